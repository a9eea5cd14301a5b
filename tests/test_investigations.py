"""Money trails, training exports, the flag model and daily quality figures."""

import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from tests.conftest import data_dir
from txlens.operators import flagging, funds, quality, sequences, versions
from txlens.plans import analytics
from txlens.sources.tables import read_source
T0 = dt.datetime(2026, 3, 1)
TRANSFERS = "from_wallet_id long, to_wallet_id long, created_at timestamp, usd_amount decimal(18,2), is_flagged int"


def plain_trail(rows):
    """Transfers in order of time, those of one moment judged by what happened before it."""
    first, found = {}, {}
    real = [r for r in rows if r[0] and r[1] and r[0] != r[1] and r[2]]
    for moment in sorted({r[2] for r in real}):
        tainted = [r for r in real if r[2] == moment and (r[4] or first.get(r[0], moment) < moment)]
        for _, to, at, usd, flagged in tainted:
            first.setdefault(to, at)
            seen = found.setdefault(to, [at, 0, Decimal(0), False])
            seen[1:] = [seen[1] + 1, seen[2] + usd, seen[3] or bool(flagged)]
    return {wallet: tuple(seen) for wallet, seen in found.items()}


def test_trail_equals_a_plain_loop(spark):
    draw = random.Random(2)
    minute = dt.timedelta(minutes=1)
    rows = [(draw.randrange(9), draw.randrange(9), T0 + draw.randrange(30) * minute, Decimal(draw.randrange(500)),
             int(draw.random() < 0.1)) for _ in range(120)]
    rows += [(100 + i, 101 + i, T0 + i * minute, Decimal(1), int(i == 0)) for i in range(12)]  # a long chain
    rows += [(200, 201, T0, Decimal(1), 1), (201, 202, T0, Decimal(1), 0), (202, 200, None, Decimal(1), 1)]
    got = funds.trace_flagged_funds(spark.createDataFrame(rows, TRANSFERS)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain_trail(rows)
    assert len(got) > 20 and 112 in {r[0] for r in got} and 202 not in {r[0] for r in got}


def test_wallets_are_numbered_without_gaps(spark, odd):
    wallets = versions.current_wallets(read_source(spark, odd, "wallets"))
    tx = versions.current_transactions(read_source(spark, odd, "transactions"))
    nodes, _ = funds.wallet_graph(tx, wallets)
    rows = nodes.collect()
    assert sorted(r.node for r in rows) == list(range(len(rows)))
    assert {r.wallet_id for r in rows} >= {r.wallet_id for r in wallets.collect()}
    assert len({r.wallet_id for r in rows}) == len(rows)


def test_a_busy_user_is_ordered_by_the_hour(spark):
    rows = [(i, 1 if i % 3 else i, T0 + dt.timedelta(minutes=7 * (i // 2)), Decimal(i), i % 2) for i in range(400)]
    tx = spark.createDataFrame(rows, "transaction_id long, user_id long, created_at timestamp, "
                                     "usd_amount decimal(18,2), is_flagged int")
    ordered = sequences.in_user_order(tx)
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    assert "Window [row_number() windowspecdefinition(user_id" in plan and "_hour" in plan
    got = [r for r in sequences.user_sequences(tx, 30).orderBy("sequence_no").collect() if r.user_id == 1]
    want = [r[0] for r in rows if r[1] == 1]
    assert [i for r in got for i in r.transaction_ids] == want
    assert {len(r.labels) for r in got[:-1]} == {30} and got[0].seconds_since_prev[0] is None


def test_probabilities_know_nothing_of_later_transactions(spark):
    tx = versions.current_transactions(read_source(spark, data_dir("sf0.001"), "transactions"))
    tx = tx.checkpoint()
    moment = "created_at < timestamp'2026-05-01'"
    later = tx.filter(f"not ({moment})").selectExpr(
        *[c for c in tx.columns if c not in ("usd_amount", "is_flagged", "user_id")],
        "cast(usd_amount * 7 as decimal(18,2)) as usd_amount", "1 - is_flagged as is_flagged", "1 as user_id")
    other = tx.filter(moment).unionByName(later)
    before, after = (sorted(map(str, flagging.known_features(t).filter(moment).collect())) for t in (tx, other))
    assert before and before == after


def test_daily_failures_add_up_to_the_violation_reports(spark, odd):
    monitor = analytics.data_quality_monitor_job(spark, odd).groupBy("table_name", "column_name", "rule").sum("failed_rows")
    got = {tuple(r[:3]): r[3] for r in monitor.collect() if r.rule in ("length", "unique", "range", "ipv4") and r[3]}
    source = {t: read_source(spark, odd, t) for t in quality.UNIQUE}
    found = quality.account_violations(source["users"], source["wallets"]).filter("rule <> 'owner'").select(
        "table_name", "column_name", "rule").collect()
    found += [("transactions", *r) for r in quality.transaction_violations(source["transactions"]).select(
        "column_name", "rule").collect()]
    assert got == {key: found.count(key) for key in set(found)}


def test_daily_figures_shuffle_no_whole_rows(spark, sf001):
    figures = quality.daily_quality({t: read_source(spark, sf001, t) for t in quality.UNIQUE})
    plan = figures._jdf.queryExecution().optimizedPlan().toString()
    carried = set(re.findall(r"first\((\w+)#", plan))
    assert "_failed" in carried
    assert carried <= {"_failed", "user_id", "from_wallet_id"} | {f"_shared_{c}" for u in quality.UNIQUE.values() for c in u}
