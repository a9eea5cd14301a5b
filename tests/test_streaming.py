"""Streams over a feed of several files give the same tables as the batch jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of, same_rows
from tests.conftest import duck
from txlens.operators.versions import latest_version
from txlens.plans import analytics
from txlens.session import fresh_dir
from txlens.streaming import jobs, maintain, replay
from txlens.streaming.feed import run_with_retries, transactions_stream


@pytest.fixture(scope="module")
def parts(odd):
    """The transactions in order of arrival, in three parts."""
    table = pq.read_table(f"{odd}/transactions.parquet")
    size = -(-len(table) // 3)
    return [table.slice(i * size, size) for i in range(3)]


@pytest.fixture(scope="module")
def feed(parts, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feed")
    for i, part in enumerate(parts):
        pq.write_table(part, folder / f"transactions-{i}.parquet")
    return str(folder)


@pytest.mark.parametrize("live,batch", [
    (replay.synced_history, analytics.normalized_transactions),
    (replay.live_user_daily_stats, analytics.user_daily_stats_table),
    (replay.live_rapid_succession, analytics.rapid_succession_hits),
], ids=["history", "daily", "rapid"])
def test_live_table_equals_batch_table(spark, odd, feed, live, batch):
    same_rows(rows_of(live(spark, feed, files_per_trigger=1)), rows_of(batch(spark, odd)))


def test_alerts_equal_batch_rules(spark, odd, feed):
    got = rows_of(replay.live_alerts(spark, feed, files_per_trigger=1))
    hits = jobs.row_rule_hits_from_rows(analytics.normalized_transactions(spark, odd))
    row = latest_version(hits, ["transaction_id", "alert_type"], "updated_at").select(
        "alert_type", "user_id", "transaction_id", F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("bigint").alias("tx_count"))
    velocity = maintain.velocity_rows(analytics.current_transactions_view(spark, odd)).drop(maintain.DAY)
    same_rows(got, rows_of(row.unionByName(velocity)))
    same_rows(got, duck(odd).execute(jobs.STREAM_ALERTS_SQL).fetchall())


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, odd, parts, tmp_path):
    state, hourly, daily, progress = (fresh_dir(spark, n) for n in ("s", "h", "d", "progress"))
    for i, part in enumerate(parts):
        pq.write_table(part, tmp_path / f"transactions-{i}.parquet")
        if i != 1:  # the first run sees one file, the second the other two
            run_with_retries(lambda: jobs.maintain_rollups(
                spark, transactions_stream(spark, f"{tmp_path}/transactions*.parquet"),
                state, hourly, daily, progress, available_now=True))
    same_rows(rows_of(maintain.read_derived(spark, hourly)), rows_of(analytics.hourly_metrics_table(spark, odd)))
