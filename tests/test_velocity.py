"""Velocity alerts are raised once each, whatever order and batches the rows arrive in."""

from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from tests.compare import rows_of, same_rows
from tests.conftest import duck
from txlens.schemas import SPECS
from txlens.session import fresh_dir
from txlens.streaming import velocity
from txlens.streaming.feed import run_with_retries, transactions_stream

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


class Feed:
    """A feed folder that receives files, and a stream that is started anew after each."""

    def __init__(self, spark, folder, **options):
        self.spark, self.folder, self.options, self.files = spark, folder, options, 0
        self.raised, self.progress = fresh_dir(spark, "t-raised"), fresh_dir(spark, "t-progress")

    def receive(self, table):
        pq.write_table(table, self.folder / f"transactions-{self.files}.parquet")
        self.files += 1
        self.run = run_with_retries(lambda: velocity.raise_velocity_alerts(
            self.spark, transactions_stream(self.spark, str(self.folder)), self.raised, self.progress,
            available_now=True, **self.options))

    def make(self, *rows):
        """Receive made-up transactions, given as (id, user, minutes after noon)."""
        schema = SPECS["transactions"].schema
        at = [(i, u, None if m is None else NOON + timedelta(minutes=m)) for i, u, m in rows]
        full = [tuple({"transaction_id": i, "user_id": u, "created_at": t, "updated_at": t or NOON}.get(f.name)
                      for f in schema.fields) for i, u, t in at]
        self.receive(self.spark.createDataFrame(full, schema).toArrow())

    def alerts(self):
        return sorted(r.transaction_id for r in velocity.read_velocity_alerts(self.spark, self.raised).collect())


def test_alerts_equal_sql_over_the_finished_feed(spark, odd, tmp_path):
    table = pq.read_table(f"{odd}/transactions.parquet")
    size = -(-len(table) // 2)
    feed = Feed(spark, tmp_path, lateness="1000 days")
    for i in range(2):
        feed.receive(table.slice(i * size, size))
    want = duck(odd).execute(velocity.VELOCITY_ALERTS_SQL).fetchall()
    assert want
    same_rows(rows_of(velocity.read_velocity_alerts(spark, feed.raised)), want)


def test_late_row_lifts_later_transactions_across_restarts(spark, tmp_path):
    feed = Feed(spark, tmp_path, min_count=3)
    feed.make((1, 7, 50), (2, 7, 70), (3, 8, 55), (4, 7, None))
    assert feed.alerts() == []
    feed.make((5, 7, 10), (1, 7, 50), (6, 7, 130))  # 10 and 70 minutes are an hour apart, which counts
    assert feed.alerts() == [2]
    feed.make((7, 7, 71), (2, 7, 70))
    assert feed.alerts() == [2, 6, 7]


def test_rows_behind_the_allowed_lateness_are_left_out(spark, tmp_path):
    feed = Feed(spark, tmp_path, min_count=2, lateness="2 hours")
    feed.make((1, 7, 0), (2, 8, 600))
    feed.make((3, 7, 1), (4, 8, 590))
    assert feed.alerts() == [2]


def test_users_of_a_moment_share_their_states(spark, tmp_path):
    feed = Feed(spark, tmp_path, min_count=2)
    feed.make(*((2 * user + k, user, k * (59 + user % 3)) for user in range(300) for k in (0, 1)))
    assert feed.alerts() == [2 * user + 1 for user in range(300) if user % 3 < 2]
    states = max(o["numRowsTotal"] for p in feed.run.recentProgress for o in p["stateOperators"])
    assert 0 < states <= 2 * velocity.SPREAD
