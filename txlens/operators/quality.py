"""Data-quality reports: constraint violations and orphaned foreign keys.

Violations never remove a row; the checked table passes on unchanged and the
report is a separate table. All row-level rules are evaluated in one
projection into an array of failed (column, rule) pairs that is exploded;
uniqueness needs the set of values held by more than one key, those whose
least and greatest key differ, and joined back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.functions.columns import code_point_length, is_ipv4
from txlens.functions.skew import dealt
from txlens.schemas import SPECS


#: Columns whose values belong to one key only.
UNIQUE = {"users": ("username", "email"), "wallets": ("wallet_address",), "transactions": ("transaction_hash",)}


def shared_values(df: DataFrame, value: str, key: str) -> DataFrame:
    """Values of ``value`` held by more than one distinct ``key`` (NULL ignored)."""
    return (df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
              .filter("_first <> _last").select(value, F.lit(True).alias(f"_shared_{value}")))


def _failures(df: DataFrame, checks: list[tuple[str, str, F.Column]]) -> DataFrame:
    failed = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))
        for column, rule, cond in checks]))
    return df.withColumn("_failed", failed)


def constraint_violations(df: DataFrame, table: str, unique: tuple[str, ...] = (),
                          extra: list[tuple[str, str, F.Column]] | None = None) -> DataFrame:
    """One row per (key, version, column, rule) that a distinct row of ``table`` fails.

    Rules: ``length`` (more code points than declared), ``unique`` (the value
    is also held by another key), plus any ``extra`` rules. NULL never
    fails ``length`` or ``unique``.
    """
    spec = SPECS[table]
    key = spec.key[0]
    # Rows equal in key and version are replayed copies, so deduplicating on
    # those two columns gives the distinct rows without hashing wide rows.
    rows = df.dropDuplicates([key, spec.version]) if spec.version else df.distinct()
    for col in unique:
        rows = rows.join(shared_values(rows, col, key), col, "left")
    checks = [(c, "length", code_point_length(c) > n) for c, n in spec.lengths.items()]
    checks += [(c, "unique", F.coalesce(F.col(f"_shared_{c}"), F.lit(False))) for c in unique]
    checks += extra or []
    version = spec.version or "created_at"
    flagged = _failures(rows, checks)
    return (flagged.select(F.col(key).alias("record_id"), F.col(version).alias("updated_at"),
                           F.explode("_failed").alias("f"))
                   .select("record_id", "updated_at", "f.column_name", "f.rule")
                   .distinct())


def row_rules(table: str) -> list[tuple[str, str, F.Column]]:
    """(column, rule, failed) of the rules that a transaction's own row decides."""
    if table != "transactions":
        return []
    return [("confirmations", "range", (F.col("confirmations") < 0) | (F.col("confirmations") > 65535)),
            ("ip_address", "ipv4", F.col("ip_address").isNotNull() & ~is_ipv4("ip_address"))]


def transaction_violations(transactions: DataFrame) -> DataFrame:
    """Constraint violations in transactions: length, range, ipv4 and unique hash."""
    v = constraint_violations(transactions, "transactions", unique=UNIQUE["transactions"],
                              extra=row_rules("transactions"))
    return v.select(F.col("record_id").alias("transaction_id"), "updated_at", "column_name", "rule")


def account_violations(users: DataFrame, wallets: DataFrame) -> DataFrame:
    """Constraint violations in users and wallets, tagged with the table name."""
    u = constraint_violations(users, "users", unique=UNIQUE["users"])
    w = constraint_violations(wallets, "wallets", unique=UNIQUE["wallets"],
                              extra=[("user_id", "owner", F.col("user_id").isNull())])
    cols = ["table_name", "record_id", "updated_at", "column_name", "rule"]
    return (u.withColumn("table_name", F.lit("users")).select(*cols)
             .unionByName(w.withColumn("table_name", F.lit("wallets")).select(*cols)))


# (child table, child key, foreign-key column, parent table, parent key)
FOREIGN_KEYS = (
    ("wallets", "wallet_id", "user_id", "users", "user_id"),
    ("transactions", "transaction_id", "user_id", "users", "user_id"),
    ("transactions", "transaction_id", "from_wallet_id", "wallets", "wallet_id"),
    ("merchant_transactions", "id", "transaction_id", "transactions", "transaction_id"),
    ("merchant_transactions", "id", "merchant_id", "merchants", "merchant_id"),
    ("alerts", "alert_id", "transaction_id", "transactions", "transaction_id"),
    ("alerts", "alert_id", "user_id", "users", "user_id"),
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (child_table, child_key, column_name, missing_id) for every
    non-NULL foreign key that matches no parent key; NULL is never an orphan."""
    parts = []
    for child, child_key, column, parent, parent_key in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(parent_key).alias("missing_id")).distinct()
        refs = (tables[child].filter(F.col(column).isNotNull())
                .select(F.col(child_key).alias("child_key"), F.col(column).alias("missing_id"))
                .distinct())
        parts.append(refs.join(dealt(keys), "missing_id", "left_anti")
                         .select(F.lit(child).alias("child_table"), "child_key",
                                 F.lit(column).alias("column_name"), "missing_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """Checked and failing rows of users, wallets and transactions per day, column and rule.

    A row counts on the day of its version, replayed copies once. Every column is checked for
    missing values (null or empty); length, unique, range and ipv4 are the rules of the
    violation reports, and orphan finds ids without a parent. All checks of a table are
    counted together, so days are the only key that its rows are grouped by.

    What a row's own values decide is judged where the row is read and kept as the bits of one
    number, so that shuffles carry that number and the ids instead of whole rows.
    """
    parts = []
    for table, unique in UNIQUE.items():
        spec = SPECS[table]
        own = [(f.name, "missing", F.col(f.name).isNull() | (F.col(f.name).cast("string") == ""))
               for f in spec.schema.fields]
        own += [(c, "length", code_point_length(c) > n) for c, n in spec.lengths.items()] + row_rules(table)
        bits = [F.when(failed, F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
                for i, (_, _, failed) in enumerate(own)]
        parents = [column for child, _, column, _, _ in FOREIGN_KEYS if child == table]
        rows = tables[table].select(spec.key[0], spec.version, *parents, *unique,
                                    reduce(Column.bitwiseOR, bits).alias("_failed"))
        checks = [(c, r, F.bit_get("_failed", F.lit(i)) == 1) for i, (c, r, _) in enumerate(own)]
        for column in unique:
            rows = rows.join(dealt(shared_values(tables[table], column, spec.key[0])), column, "left").drop(column)
            checks.append((column, "unique", F.col(f"_shared_{column}")))
        rows = rows.dropDuplicates([spec.key[0], spec.version])
        for child, _, column, parent, key in FOREIGN_KEYS:
            if child == table:
                known = tables[parent].select(F.col(key).alias(column)).distinct().withColumn(f"_has_{column}", F.lit(True))
                rows = rows.join(dealt(known), column, "left")
                checks.append((column, "orphan", F.col(column).isNotNull() & F.col(f"_has_{column}").isNull()))
        counts = [F.count_if(F.coalesce(failed, F.lit(False))) for _, _, failed in checks]
        days = rows.groupBy(F.to_date(spec.version).alias("day")).agg(
            F.count("*").alias("checked_rows"), F.array(*counts).alias("failed"))
        names = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")) for c, r, _ in checks])
        parts.append(days.select("day", F.lit(table).alias("table_name"), "checked_rows",
                                 F.explode(F.arrays_zip(names.alias("check"), F.col("failed"))).alias("c")))
    return reduce(DataFrame.unionByName, parts).select(
        "day", "table_name", "c.check.column_name", "c.check.rule", "checked_rows", F.col("c.failed").alias("failed_rows"))


def check_constraints(df: DataFrame, table: str) -> DataFrame:
    """Violations of ``table``'s declared rules: the per-table report for
    transactions, users or wallets, and length rules for the other tables."""
    if table == "transactions":
        return transaction_violations(df)
    if table == "users":
        return constraint_violations(df, "users", unique=("username", "email"))
    if table == "wallets":
        return constraint_violations(df, "wallets", unique=("wallet_address",),
                                     extra=[("user_id", "owner", F.col("user_id").isNull())])
    return constraint_violations(df, table)
