"""SQL of the analytics views, for DuckDB over the raw source tables.

These restate, in plain SQL, what the Spark operators compute, so that tests
can compare a job with an independent engine. Each constant is a ``WITH``
clause body that later SQL builds on.
"""

# Normalized projection of a transactions row (fills, 0/1 flag, millisecond cut,
# review and agent columns dropped).
NORMALIZED_TRANSACTION_COLUMNS_SQL = """
    transaction_id, transaction_hash,
    coalesce(user_id, 0) AS user_id,
    coalesce(from_wallet_id, 0) AS from_wallet_id,
    coalesce(to_wallet_id, 0) AS to_wallet_id,
    coalesce(nullif(to_address, ''), '') AS to_address,
    coalesce(amount, 0)::DECIMAL(20,8) AS amount,
    coalesce(nullif(currency, ''), 'BTC') AS currency,
    coalesce(usd_amount, 0)::DECIMAL(18,2) AS usd_amount,
    coalesce(nullif(transaction_type, ''), 'unknown') AS transaction_type,
    coalesce(nullif(status, ''), 'pending') AS status,
    coalesce(fee, 0)::DECIMAL(20,8) AS fee,
    coalesce(nullif(network, ''), 'unknown') AS network,
    coalesce(confirmations, 0)::INTEGER AS confirmations,
    block_number,
    coalesce(risk_score, 0)::DECIMAL(5,2) AS risk_score,
    CASE WHEN is_flagged THEN 1 ELSE 0 END::INTEGER AS is_flagged,
    coalesce(nullif(flag_reason, ''), '') AS flag_reason,
    coalesce(nullif(ip_address, ''), '0.0.0.0') AS ip_address,
    coalesce(nullif(device_id, ''), '') AS device_id,
    coalesce(nullif(country_code, ''), 'XX') AS country_code,
    date_trunc('millisecond', created_at) AS created_at,
    date_trunc('millisecond', completed_at) AS completed_at,
    date_trunc('millisecond', updated_at) AS updated_at
"""

# Latest version of each transaction, normalized.
CURRENT_TRANSACTIONS_SQL = f"""
tx AS (
  SELECT {NORMALIZED_TRANSACTION_COLUMNS_SQL}
  FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)"""

# Every distinct transaction version, normalized (later one wins within a millisecond).
TRANSACTION_HISTORY_SQL = f"""
history AS (
  SELECT {NORMALIZED_TRANSACTION_COLUMNS_SQL}
  FROM transactions
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id, date_trunc('millisecond', updated_at)
    ORDER BY updated_at DESC) = 1
)"""

NORMALIZED_USER_COLUMNS_SQL = """
    user_id, username, email,
    coalesce(nullif(full_name, ''), '') AS full_name,
    coalesce(nullif(country_code, ''), 'XX') AS country_code,
    coalesce(nullif(kyc_level, ''), 'basic') AS kyc_level,
    CASE WHEN is_verified THEN 1 ELSE 0 END::INTEGER AS is_verified,
    date_trunc('millisecond', registration_date) AS registration_date,
    date_trunc('millisecond', last_login) AS last_login,
    coalesce(risk_score, 0)::DECIMAL(5,2) AS risk_score,
    date_trunc('millisecond', created_at) AS created_at,
    date_trunc('millisecond', updated_at) AS updated_at
"""

NORMALIZED_WALLET_COLUMNS_SQL = """
    wallet_id, user_id, wallet_address,
    coalesce(nullif(wallet_type, ''), 'hot') AS wallet_type,
    coalesce(nullif(currency, ''), 'BTC') AS currency,
    coalesce(balance, 0)::DECIMAL(20,8) AS balance,
    CASE WHEN is_active THEN 1 ELSE 0 END::INTEGER AS is_active,
    date_trunc('millisecond', created_at) AS created_at,
    date_trunc('millisecond', updated_at) AS updated_at
"""

CURRENT_USERS_SQL = f"""
cu AS (
  SELECT {NORMALIZED_USER_COLUMNS_SQL}
  FROM users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
)"""

CURRENT_WALLETS_SQL = f"""
cw AS (
  SELECT {NORMALIZED_WALLET_COLUMNS_SQL}
  FROM wallets
  QUALIFY row_number() OVER (PARTITION BY wallet_id ORDER BY updated_at DESC) = 1
)"""


def half_up_mean_sql(column: str, out_type: str) -> str:
    """Exact mean of a non-negative 2-decimal column, rounded half up to 2 places.

    Works in integer cents, since DuckDB averages decimals as doubles.
    """
    cents = f"CAST(round({column} * 100) AS HUGEINT)"
    return (f"CAST(CAST((2 * sum({cents}) + count({column})) // (2 * count({column})) AS DECIMAL(38,0))"
            f" / 100 AS {out_type})")
