"""Row changes on the source side: upserts, cascading deletes and audit trails.

These re-express the source database's row rules as joins: an update trigger
becomes a full outer join that stamps every touched row, a cascading delete
becomes semi and anti joins, and audit records come from comparing two
snapshots or from parsing the JSON values of the audit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_updates(base: DataFrame, changes: DataFrame, key: str, as_of,
                  stamp: str = "updated_at") -> DataFrame:
    """Merge ``changes`` into ``base`` on ``key``.

    A matched key takes every column from its change row (``update``), a new
    key is inserted (``insert``), other base rows are kept (``keep``). Touched
    rows get ``stamp`` = ``as_of`` whether or not a value changed, as the
    source's update trigger does. Applying the same changes again gives the
    same table.
    """
    cols = base.columns
    b = base.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    c = changes.select(*[F.col(x).alias(f"c_{x}") for x in cols])
    j = b.join(c, F.col(f"b_{key}") == F.col(f"c_{key}"), "full_outer")
    in_b = F.col(f"b_{key}").isNotNull()
    in_c = F.col(f"c_{key}").isNotNull()
    action = (F.when(in_b & in_c, F.lit("update"))
               .when(in_c, F.lit("insert")).otherwise(F.lit("keep")))
    out = []
    for x in cols:
        if x == stamp:
            e = F.when(in_c, F.lit(as_of).cast("timestamp")).otherwise(F.col(f"b_{x}"))
        else:
            e = F.when(in_c, F.col(f"c_{x}")).otherwise(F.col(f"b_{x}"))
        out.append(e.alias(x))
    return j.select(*out, action.alias("action"))


def cascade_delete(users: DataFrame, wallets: DataFrame, transactions: DataFrame,
                   alerts: DataFrame, requested: DataFrame):
    """Delete requested users with their wallets, unless still referenced.

    ``requested`` has one column ``user_id``. Returns ``(outcome, users_after,
    wallets_after)``. A request is ``missing`` when no users row has the id,
    ``blocked`` when a transaction or alert still names the user, else
    ``deleted``. A deleted user's wallets are those whose latest version has
    that owner; every version of the user and of those wallets is removed.
    """
    from txlens.operators.versions import latest_version

    req = requested.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    exists = users.select("user_id").distinct().withColumn("_exists", F.lit(True))
    referenced = (transactions.select("user_id").unionByName(alerts.select("user_id"))
                  .filter(F.col("user_id").isNotNull()).distinct()
                  .withColumn("_referenced", F.lit(True)))
    owned = (latest_version(wallets, "wallet_id", "updated_at")
             .filter(F.col("user_id").isNotNull())
             .select("wallet_id", "user_id"))
    wallet_counts = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("_wallets"))
    judged = (req.join(exists, "user_id", "left")
                 .join(referenced, "user_id", "left")
                 .join(wallet_counts, "user_id", "left"))
    outcome_col = (F.when(F.col("_exists").isNull(), F.lit("missing"))
                    .when(F.col("_referenced").isNotNull(), F.lit("blocked"))
                    .otherwise(F.lit("deleted")))
    outcome = judged.select(
        "user_id", outcome_col.alias("outcome"),
        F.when(outcome_col == "deleted", F.coalesce("_wallets", F.lit(0)))
         .otherwise(F.lit(0)).cast("bigint").alias("wallets_removed"))
    deleted = outcome.filter(F.col("outcome") == "deleted").select("user_id")
    gone_wallets = owned.join(deleted, "user_id", "left_semi").select("wallet_id")
    users_after = users.join(deleted, "user_id", "left_anti")
    wallets_after = wallets.join(gone_wallets, "wallet_id", "left_anti")
    return outcome, users_after, wallets_after


def audit_diff(before: DataFrame, after: DataFrame, key: str,
               ignore: tuple[str, ...] = ("updated_at",)) -> DataFrame:
    """Insert, update and delete records between two snapshots of one table.

    Columns are compared NULL-safely and exactly; ``changed_columns`` lists the
    differing columns other than ``ignore``, ascending. Rows equal apart from
    the ignored columns are not reported.
    """
    cols = [c for c in before.columns if c != key and c not in ignore]
    b = before.select(F.col(key), *[F.col(c).alias(f"o_{c}") for c in before.columns if c != key],
                      F.lit(True).alias("_in_old"))
    a = after.select(F.col(key), *[F.col(c).alias(f"n_{c}") for c in after.columns if c != key],
                     F.lit(True).alias("_in_new"))
    j = b.join(a, key, "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in sorted(cols)]))
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    action = (F.when(~in_old, F.lit("INSERT")).when(~in_new, F.lit("DELETE"))
               .when(F.size(changed) > 0, F.lit("UPDATE")))
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return (j.select(F.col(key), action.alias("action"),
                     F.when(in_old & in_new, changed).otherwise(empty).alias("changed_columns"),
                     F.col("o_updated_at").alias("old_updated_at"),
                     F.col("n_updated_at").alias("new_updated_at"))
             .filter(F.col("action").isNotNull()))


JSON_OBJECT = T.MapType(T.StringType(), T.StringType())


# A number in JSON text, after the strings and other characters since the last one.
NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def _object_map(text: F.Column) -> F.Column:
    # read as the only element of an array, since the parser ignores text after an object
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(JSON_OBJECT),
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = F.when((F.size(listed) == 1) & text.rlike(r"\}\s*\z"), listed[0])
    return F.coalesce(whole, F.create_map().cast(JSON_OBJECT))


def parse_object(c: str) -> F.Column:
    """A JSON object column as a map of field to value text; anything else is empty.

    String values come without quotes, other values as their JSON text, and a
    JSON null as NULL. Invalid JSON and non-objects read as an empty map.
    """
    found = _object_map(F.col(c))
    # the parser rewrites numbers (1.10 as 1.1), so these are read from a copy that has them in quotes
    exact = _object_map(F.regexp_replace(F.col(c), NEXT_NUMBER, '$1"$2"'))
    return F.transform_values(found, lambda k, v: F.when(v.rlike(r"^[{\[]"), v).otherwise(exact[k]))


def audit_field_changes(audit_log: DataFrame) -> DataFrame:
    """One row per updated field of each audit-log update, with old and new values."""
    updates = (audit_log.filter(F.lower(F.trim("action")) == "update")
                        .select("log_id", "table_name", "record_id", "created_at",
                                parse_object("old_values").alias("_old"),
                                parse_object("new_values").alias("_new")))
    fields = updates.select("*", F.explode(F.array_union(F.map_keys("_old"),
                                                         F.map_keys("_new"))).alias("field"))
    in_old = F.map_contains_key("_old", F.col("field"))
    in_new = F.map_contains_key("_new", F.col("field"))
    old_v = F.when(in_old, F.col("_old")[F.col("field")])
    new_v = F.when(in_new, F.col("_new")[F.col("field")])
    differs = (in_old != in_new) | ~old_v.eqNullSafe(new_v)
    return (fields.filter(differs)
                  .select("log_id", "table_name", "record_id", "field",
                          old_v.alias("old_value"), new_v.alias("new_value"), "created_at"))


def record_differences(source: DataFrame, held: DataFrame, key: str, version: str = "updated_at") -> DataFrame:
    """Records that ``held`` lacks, holds in another state, or keeps though ``source`` has none.

    Both have one row per ``key`` and the same columns. ``problem`` is 'missing', 'outdated'
    or 'deleted'; a NULL equals a NULL, and text is compared exactly.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key).alias("record_id"), F.struct(*source.columns).alias(name))

    problem = (F.when(F.col("h").isNull(), "missing").when(F.col("s").isNull(), "deleted")
                .when(~F.col("s").eqNullSafe(F.col("h")), "outdated"))
    return (side(source, "s").join(side(held, "h"), "record_id", "full")
            .select("record_id", problem.alias("problem"), F.col(f"s.{version}").alias(f"source_{version}"),
                    F.col(f"h.{version}").alias(f"analytics_{version}"))
            .filter("problem is not null"))
