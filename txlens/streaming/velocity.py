"""Alert on users who make many transactions in a short time, as these arrive.

Spark keeps the recent transactions as keyed state. A stretch of the clock has a state of its own,
which also gets the transactions that its first windows reach back to. So a batch touches only the
stretches its rows fall into. Within a stretch users are spread over a few states, so that a live feed
keeps several tasks busy. All users of a state are counted at once: what a state costs besides its rows
doesn't grow with the number of users. A stretch is forgotten once no row for it can arrive any more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from txlens.functions.columns import epoch_ms
from txlens.operators import normalize
from txlens.operators.detect import _interval_ms
from txlens.plans.sql_views import TRANSACTION_HISTORY_SQL
from txlens.sources.sinks import PARQUET_OPTIONS
from txlens.streaming.feed import run_stream
from txlens.streaming.jobs import EPOCH, _epoch_folder

ALERT = "transaction_id long, user_id long, created_at timestamp"
SEEN = "users array<long>, times array<long>, ids array<long>, raised array<boolean>"
WIDTHS = 6  # length of a stretch, in lengths of the counted time
SPREAD = 8  # states per stretch


def _rising(width: int, min_count: int):
    """The state update of a stretch: yields transactions that have just reached ``min_count``."""
    def update(key, frames, state):
        start = int(key[0]) * WIDTHS * width
        end = start + WIDTHS * width
        if state.hasTimedOut:
            state.remove()
            return
        known = np.array(state.get if state.exists else [[]] * 4, "int64")
        new = [f[["user_id", "time", "transaction_id"]].to_numpy("int64").T for f in frames]
        # copies and later versions come after what is known, and change nothing
        seen = np.hstack([known, *(np.vstack([n, np.zeros_like(n[:1])]) for n in new)])
        seen = seen[:, np.lexsort(seen[2::-1])]
        differs = (seen[:3, 1:] != seen[:3, :-1]).any(axis=0)
        users, times, ids, raised = seen[:, np.append(True, differs)]
        # users are laid out one after another, too far apart to meet in a window
        at = times + np.append(0, np.cumsum(users[1:] != users[:-1])) * (WIDTHS + 2) * width
        count = np.searchsorted(at, at, "right") - np.searchsorted(at, at - width, "left")
        rises = (count >= min_count) & (times >= start) & (raised == 0)
        state.update((users.tolist(), times.tolist(), ids.tolist(), (rises | (raised == 1)).tolist()))
        state.setTimeoutTimestamp(end)
        if rises.any():
            yield pd.DataFrame({"transaction_id": ids[rises], "time": times[rises], "user_id": users[rises]})

    return update


def velocity_alerts(stream: DataFrame, within: str = "1 hour", min_count: int = 5,
                    lateness: str = "1 day") -> DataFrame:
    """Transactions with at least ``min_count`` of their user's in the time ``within`` up to them.

    Each is returned once, in the micro-batch in which it reaches the count; a late row may lift
    transactions made after it. Rows more than ``lateness`` behind the newest one are left out, and so
    are rows without a time. A version that changes a transaction's user or time counts as another one.
    """
    width = _interval_ms(within)
    rows = (normalize.normalize_rows(stream, "transactions").filter("created_at is not null")
                     .withWatermark("created_at", lateness))
    stretches = [F.floor((epoch_ms("created_at") + F.lit(reach)) / F.lit(WIDTHS * width)) for reach in (0, width)]
    placed = rows.select("user_id", "transaction_id", "created_at", epoch_ms("created_at").alias("time"),
                         F.pmod(F.hash("user_id"), F.lit(SPREAD)).alias("part"),
                         F.explode(F.array_distinct(F.array(*stretches))).alias("stretch"))
    hits = placed.groupBy("stretch", "part").applyInPandasWithState(
        _rising(width, min_count), "transaction_id long, time long, user_id long", SEEN, "append",
        GroupStateTimeout.EventTimeTimeout)
    return hits.select("transaction_id", "user_id", F.timestamp_millis("time").alias("created_at"))


def raise_velocity_alerts(spark: SparkSession, stream: DataFrame, raised: str, checkpoint: str,
                          within: str = "1 hour", min_count: int = 5, lateness: str = "1 day",
                          interval: str | None = "60 seconds", available_now: bool = False):
    """Write the alerts of each micro-batch to a folder of its own under ``raised``, which a retry replaces."""
    def process(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(_epoch_folder(raised, epoch_id))

    return run_stream(velocity_alerts(stream, within, min_count, lateness), process, checkpoint, interval,
                      available_now)


def read_velocity_alerts(spark: SparkSession, raised: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(f"{ALERT}, {EPOCH} long").parquet(raised).drop(EPOCH)


VELOCITY_ALERTS_SQL = f"""
WITH {TRANSACTION_HISTORY_SQL},
made AS (SELECT DISTINCT transaction_id, user_id, created_at FROM history WHERE created_at IS NOT NULL)
SELECT transaction_id, user_id, created_at FROM made
QUALIFY count(*) OVER (PARTITION BY user_id ORDER BY created_at
                       RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) >= 5
"""
