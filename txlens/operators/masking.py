"""Stand-ins for personal data, so that real tables can serve development and training."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Personal columns and the kind of value they hold; columns of one kind share their stand-ins.
PERSONAL = {
    "username": "username", "email": "email", "full_name": "full_name", "ip_address": "ip_address",
    "device_id": "device_id", "transaction_hash": "transaction_hash",
    "wallet_address": "address", "to_address": "address",
}
#: Values that mean a missing one and stay as they are.
MISSING = ("", "0.0.0.0")


def stand_in(column: str, kind: str, secret: str) -> Column:
    """A keyed digest (HMAC-SHA-256) of each value, in hexadecimal; missing values stay.

    The key is used in Python rather than in a column expression, since Spark writes the
    constants of expressions into query plans and event logs.
    """
    key = hmac.digest(secret.encode(), kind.encode(), "sha256")

    @F.pandas_udf("string")
    def digest(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.digest(key, v.encode(), "sha256").hex(), na_action="ignore")

    return F.when(F.col(column).isin(*MISSING), F.col(column)).otherwise(digest(column))


def masked(table: DataFrame, secret: str) -> DataFrame:
    """``table`` with a stand-in for every personal value; other columns keep their values.

    Equal values get equal stand-ins, in every table and run with the same ``secret``, and
    different values different ones. Without the secret none can be worked out from its value.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    return table.select(*[stand_in(c, PERSONAL[c], secret).alias(c) if c in PERSONAL else F.col(c)
                          for c in table.columns])
