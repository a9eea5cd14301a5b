"""Table specifications of the exchange's source database and analytics side.

Each spec holds the declared source schema, the primary key, the version
column, declared string lengths (checked by the quality reports), the fill
values used on the way into the analytics tables (NULL *or* empty string is
replaced), and the column defaults the source applies when an insert omits a
column. Schemas are always declared, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampType()
MONEY = T.DecimalType(20, 8)
USD = T.DecimalType(18, 2)
SCORE = T.DecimalType(5, 2)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    version: str | None
    lengths: dict[str, int] = field(default_factory=dict)
    fills: dict[str, object] = field(default_factory=dict)
    flags: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    insert_defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def timestamps(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.TimestampType)]

    @property
    def analytics_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.dropped]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# "now" marks an insert default of the insert time.
NOW = "now"

USERS = TableSpec(
    name="users",
    schema=_struct(
        ("user_id", LONG), ("username", STR), ("email", STR), ("full_name", STR),
        ("country_code", STR), ("kyc_level", STR), ("is_verified", BOOL),
        ("registration_date", TS), ("last_login", TS), ("risk_score", SCORE),
        ("created_at", TS), ("updated_at", TS)),
    key=("user_id",),
    version="updated_at",
    lengths={"username": 50, "email": 100, "full_name": 100, "country_code": 2,
             "kyc_level": 20},
    fills={"full_name": "", "country_code": "XX", "kyc_level": "basic", "risk_score": 0},
    flags=("is_verified",),
    insert_defaults={"kyc_level": "basic", "is_verified": False, "risk_score": 0,
                     "registration_date": NOW, "created_at": NOW, "updated_at": NOW},
)

WALLETS = TableSpec(
    name="wallets",
    schema=_struct(
        ("wallet_id", LONG), ("user_id", LONG), ("wallet_address", STR),
        ("wallet_type", STR), ("currency", STR), ("balance", MONEY),
        ("is_active", BOOL), ("created_at", TS), ("updated_at", TS)),
    key=("wallet_id",),
    version="updated_at",
    lengths={"wallet_address": 100, "wallet_type": 20, "currency": 10},
    fills={"wallet_type": "hot", "currency": "BTC", "balance": 0},
    flags=("is_active",),
    insert_defaults={"wallet_type": "hot", "balance": 0, "is_active": True,
                     "created_at": NOW, "updated_at": NOW},
)

MERCHANTS = TableSpec(
    name="merchants",
    schema=_struct(
        ("merchant_id", LONG), ("merchant_name", STR), ("merchant_category", STR),
        ("country_code", STR), ("risk_level", STR), ("is_active", BOOL),
        ("created_at", TS)),
    key=("merchant_id",),
    version=None,
    lengths={"merchant_name": 100, "merchant_category": 50, "country_code": 2,
             "risk_level": 20},
    fills={"merchant_category": "general", "country_code": "XX", "risk_level": "low"},
    flags=("is_active",),
    insert_defaults={"risk_level": "low", "is_active": True, "created_at": NOW},
)

TRANSACTIONS = TableSpec(
    name="transactions",
    schema=_struct(
        ("transaction_id", LONG), ("transaction_hash", STR), ("user_id", LONG),
        ("from_wallet_id", LONG), ("to_wallet_id", LONG), ("to_address", STR),
        ("amount", MONEY), ("currency", STR), ("usd_amount", USD),
        ("transaction_type", STR), ("status", STR), ("fee", MONEY), ("network", STR),
        ("confirmations", INT), ("block_number", LONG), ("risk_score", SCORE),
        ("is_flagged", BOOL), ("flag_reason", STR), ("reviewed_by", LONG),
        ("reviewed_at", TS), ("ip_address", STR), ("device_id", STR),
        ("user_agent", STR), ("country_code", STR), ("created_at", TS),
        ("completed_at", TS), ("updated_at", TS)),
    key=("transaction_id",),
    version="updated_at",
    lengths={"transaction_hash": 100, "to_address": 100, "currency": 10,
             "transaction_type": 20, "status": 20, "network": 20, "device_id": 100,
             "country_code": 2},
    fills={"user_id": 0, "from_wallet_id": 0, "to_wallet_id": 0, "to_address": "",
           "amount": 0, "currency": "BTC", "usd_amount": 0, "fee": 0,
           "transaction_type": "unknown", "status": "pending", "network": "unknown",
           "confirmations": 0, "risk_score": 0, "flag_reason": "",
           "ip_address": "0.0.0.0", "device_id": "", "country_code": "XX"},
    flags=("is_flagged",),
    dropped=("reviewed_by", "reviewed_at", "user_agent"),
    insert_defaults={"fee": 0, "status": "pending", "confirmations": 0, "risk_score": 0,
                     "is_flagged": False, "created_at": NOW, "updated_at": NOW},
)

ALERTS = TableSpec(
    name="alerts",
    schema=_struct(
        ("alert_id", LONG), ("transaction_id", LONG), ("user_id", LONG),
        ("alert_type", STR), ("severity", STR), ("description", STR), ("status", STR),
        ("assigned_to", LONG), ("created_at", TS), ("resolved_at", TS)),
    key=("alert_id",),
    version=None,
    lengths={"alert_type": 50, "severity": 20, "status": 20},
    fills={"alert_type": "unknown", "severity": "low", "description": "", "status": "open"},
    insert_defaults={"severity": "medium", "status": "open", "created_at": NOW},
)

MERCHANT_TRANSACTIONS = TableSpec(
    name="merchant_transactions",
    schema=_struct(
        ("id", LONG), ("transaction_id", LONG), ("merchant_id", LONG),
        ("payment_method", STR), ("created_at", TS)),
    key=("id",),
    version=None,
    lengths={"payment_method": 50},
    insert_defaults={"created_at": NOW},
)

TRANSACTION_DEVICES = TableSpec(
    name="transaction_devices",
    schema=_struct(("id", LONG), ("transaction_id", LONG), ("device_key", LONG), ("created_at", TS)),
    key=("id",),
    version=None,
)

AUDIT_LOG = TableSpec(
    name="audit_log",
    schema=_struct(
        ("log_id", LONG), ("user_id", LONG), ("action", STR), ("table_name", STR),
        ("record_id", LONG), ("old_values", STR), ("new_values", STR),
        ("ip_address", STR), ("created_at", TS)),
    key=("log_id",),
    version=None,
    lengths={"action": 100, "table_name": 50},
    insert_defaults={"created_at": NOW},
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (
    USERS, WALLETS, MERCHANTS, TRANSACTIONS, ALERTS, MERCHANT_TRANSACTIONS, TRANSACTION_DEVICES,
    AUDIT_LOG)}

# Tables the sync copies to the analytics side, in the order a cycle visits them.
SYNCED = ("users", "wallets", "merchants", "transactions", "alerts")
# Versioned tables are read by cursor; the others are replaced in full each cycle.
VERSIONED = ("users", "wallets", "transactions")


def analytics_schema(table: str) -> T.StructType:
    """Columns of the analytics side of ``table``, flags as 0/1."""
    spec = SPECS[table]
    return _struct(*[(f.name, INT if f.name in spec.flags else f.dataType)
                     for f in spec.schema.fields if f.name not in spec.dropped])
