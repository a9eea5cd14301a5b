"""Accounts that are likely to belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.skew import dealt
from txlens.operators.graph import connected_components


def _to_first(holders: DataFrame, most: int | None = None) -> DataFrame:
    """Link each of the users that share a ``mark`` to the smallest one.

    ``holders`` has distinct rows of ``mark`` and ``user_id``. Marks of more than ``most``
    users link nobody. There are as many links as holders, not one for each pair.
    """
    shared = holders.groupBy("mark").agg(F.min("user_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    if most is not None:
        shared = shared.filter(F.col("n") <= most)
    return holders.join(dealt(shared), "mark").select("user_id", "first")


def linked_accounts(users: DataFrame, tx: DataFrame, devices: DataFrame, max_users: int = 10) -> DataFrame:
    """Groups of users who share an e-mail address or a device, directly or through others.

    Takes current users and transactions, and ``devices`` with the device keys recognised
    behind transactions. Addresses are compared without outer spaces and case. A device with
    more than ``max_users`` users links nobody, since emulators report one key for many people.

    One row per user of a group: ``group_id`` (its smallest user id), ``group_size``, and
    whether an address or a device links the user directly (``shares_email``, ``shares_device``).
    """
    emails = users.select(F.lower(F.trim("email")).alias("mark"), "user_id").filter("mark <> '' and user_id <> 0")
    seen = devices.select(F.col("device_key").alias("mark"), "transaction_id").dropna().distinct()
    behind = (seen.join(tx.filter("user_id <> 0").select("transaction_id", "user_id"), "transaction_id")
                  .select("mark", "user_id").distinct())
    links = (_to_first(emails).withColumn("by_email", F.lit(True))
             .unionByName(_to_first(behind, max_users).withColumn("by_email", F.lit(False))).checkpoint(eager=True))
    groups = connected_components(links.select(F.col("user_id").alias("u"), F.col("first").alias("v")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    ways = links.groupBy(F.col("user_id").alias("node")).agg(
        F.bool_or("by_email").alias("shares_email"), F.bool_or(~F.col("by_email")).alias("shares_device"))
    return (groups.join(ways, "node").join(dealt(sizes), "component")
                  .select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size",
                          "shares_email", "shares_device"))
