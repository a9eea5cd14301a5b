"""Repair of the synced tables, and masked copies."""

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of, same_rows
from txlens.operators import changes, masking, normalize, versions
from txlens.plans import storage, sync, upkeep
from txlens.schemas import SPECS, SYNCED, VERSIONED
from txlens.sources import manifest
from txlens.sources.tables import read_source, read_sources


def test_differences_tell_nulls_case_and_blanks_apart(spark):
    schema = "id long, name string, updated_at timestamp"
    source = spark.createDataFrame([(1, None, None), (2, "a", None), (3, "a", None), (4, None, None), (5, "x", None)], schema)
    held = spark.createDataFrame([(1, None, None), (2, "A", None), (3, "a ", None), (4, "", None), (6, "x", None)], schema)
    got = {r.record_id: r.problem for r in changes.record_differences(source, held, "id").collect()}
    assert got == {2: "outdated", 3: "outdated", 4: "outdated", 5: "missing", 6: "deleted"}


@pytest.mark.parametrize("compacted", [False, True])
def test_repaired_tables_equal_the_source(spark, odd, compacted):
    sources = read_sources(spark, odd, SYNCED)
    earlier, now = dict(sources), dict(sources)
    for t in VERSIONED:
        key = F.col(SPECS[t].key[0])
        earlier[t] = sources[t].filter((key % 3 != 0) & (F.col("updated_at") < F.lit("2026-05-01").cast("timestamp")))
        now[t] = sources[t].filter(key % 5 != 0)
    now["wallets"] = earlier["wallets"]
    analytics, store = sync.sync_folders(spark, "t-repair")
    sync.sync_cycle(spark, earlier, analytics, store).collect()
    if compacted:
        upkeep.compact_analytics(spark, analytics, store)
    before = manifest.latest(spark, store, "wallets")
    found = upkeep.repair_sync(spark, now, analytics, store)
    assert {(r.table_name, r.problem) for r in found.collect()} == {
        (t, p) for t in ("users", "transactions") for p in ("missing", "outdated", "deleted")}
    for t in VERSIONED:
        latest = versions.latest_version(now[t], SPECS[t].key[0], "updated_at")
        same_rows(rows_of(sync.current_table(spark, analytics, store, t)), rows_of(normalize.normalize_rows(latest, t)))
    same_rows(rows_of(sync.analytics_table(spark, analytics, store, "transactions").join(
        found.filter("table_name = 'transactions'"), F.col("transaction_id") == F.col("record_id"), "left_semi")),
        rows_of(normalize.normalize_transactions(now["transactions"]).join(
            found.filter("table_name = 'transactions'"), F.col("transaction_id") == F.col("record_id"), "left_semi")))
    assert manifest.latest(spark, store, "wallets") == before  # nothing to mend there
    assert upkeep.repair_sync(spark, now, analytics, store).isEmpty()


def test_masked_values_are_consistent_and_need_the_secret(spark):
    # made-up addresses
    rows = [(1, "0xAb", "0xab", "10.0.0.1"), (2, "0xab", "", "0.0.0.0"), (3, None, "0xAb", "10.0.0.1 ")]
    table = spark.createDataFrame(rows, "id long, wallet_address string, to_address string, ip_address string")
    one, again, other = ([tuple(r) for r in masking.masked(table, s).orderBy("id").collect()]
                         for s in ("first", "first", "second"))
    assert one == again
    assert [r[0] for r in one] == [1, 2, 3] and one[1][2:] == ("", "0.0.0.0") and one[2][1] is None
    assert one[0][1] == one[2][2] and one[0][2] == one[1][1] != one[0][1]
    assert one[0][3] != one[2][3]
    assert not {v for r in one for v in r[1:] if v} & {v for r in other for v in r[1:] if v} - {"0.0.0.0"}
    plan = masking.masked(table, "first")._jdf.queryExecution().toString()
    assert "first" not in plan
    with pytest.raises(ValueError):
        masking.masked(table, "")


def test_masked_copies_keep_all_other_columns(spark, odd):
    got = storage.export_masked_tables_job(spark, odd, "a secret")
    want = versions.current_transactions(read_source(spark, odd, "transactions"))
    assert got.schema.simpleString() == want.schema.simpleString()
    others = [c for c in want.columns if c not in masking.PERSONAL]
    same_rows(rows_of(got.select(*others)), rows_of(want.select(*others)))
    for c in set(want.columns) & set(masking.PERSONAL):
        assert got.select(c).distinct().count() == want.select(c).distinct().count()
        assert got.join(want.select(c).filter(~F.col(c).isin(*masking.MISSING)), c, "left_semi").isEmpty()
