from pyspark.sql import functions as F

from txlens.operators import forest, quality
from txlens.plans import analytics, sync
from txlens.sources.extract import incremental_extract
from txlens.sources.tables import read_source


def test_named_entry_points(spark, sf001):
    tx = read_source(spark, sf001, "transactions")
    page = incremental_extract(tx, ("2026-03-01 00:00:00", 0), 100)
    assert page.count() == 100
    assert incremental_extract(tx, None).count() == tx.count()
    assert quality.check_constraints(tx, "transactions").count() == \
        analytics.transaction_violations_table(spark, sf001).count()
    long_type = read_source(spark, sf001, "alerts").limit(3).withColumn("alert_type", F.repeat(F.lit("x"), F.lit(51)))
    assert quality.check_constraints(long_type, "alerts").filter("column_name = 'alert_type'").count() == 3


def test_full_refresh_replaces_snapshot(spark, sf001):
    root, store = sync.sync_folders(spark, "t-refresh")
    merchants = read_source(spark, sf001, "merchants")
    assert sync.full_refresh(spark, merchants, root, store, "merchants") == merchants.count()
    assert sync.full_refresh(spark, merchants.limit(3), root, store, "merchants") == 3
    assert sync.analytics_table(spark, root, store, "merchants").count() == 3


def test_isolation_forest_one_call(spark, sf001):
    cur = analytics.current_transactions_view(spark, sf001)
    nodes, scored = forest.isolation_forest(cur, ["usd_amount", "risk_score"], trees=20)
    assert nodes.select("tree").distinct().count() == 20
    assert scored.count() == cur.count()
