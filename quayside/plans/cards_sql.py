"""The card reports in DuckDB SQL."""

from quayside.functions.expressions_sql import AMOUNT, PAID_AT, parse_digits

CONFIRMED_FRAUD_IDS = "(SELECT transaction_id FROM fraud_flags WHERE fraud_flag = '1')"

CARDS_WITH_HOLDERS = """
    SELECT cust_id, card_number, card_family, credit_limit, age, customer_segment
    FROM cards JOIN cardholders USING (cust_id)
"""

TRANSACTIONS_WITH_FLAGS = (
    "SELECT * FROM card_transactions LEFT JOIN fraud_flags USING (transaction_id)"
)

FLAGGED_TRANSACTIONS = f"{TRANSACTIONS_WITH_FLAGS} WHERE fraud_flag IS NOT NULL"

FRAUD_RATE_BY_SEGMENT = f"""
    SELECT customer_segment, transaction_segment, count(DISTINCT transaction_id) AS transaction_count,
           count(DISTINCT transaction_id) FILTER (transaction_id IN {CONFIRMED_FRAUD_IDS}) AS fraud_count,
           fraud_count / transaction_count AS fraud_rate
    FROM card_transactions JOIN cards ON credit_card_id = card_number JOIN cardholders USING (cust_id)
    WHERE transaction_id IS NOT NULL
    GROUP BY 1, 2
"""

CUSTOMER_FRAUD_EXPOSURE = f"""
    SELECT cust_id, count(DISTINCT card_number) AS card_count, count(credit_card_id) AS transaction_count,
           count(*) FILTER (transaction_id IN {CONFIRMED_FRAUD_IDS}) AS fraud_count,
           coalesce(sum({AMOUNT}) FILTER (transaction_id IN {CONFIRMED_FRAUD_IDS}), 0)::DECIMAL(28, 2) AS fraud_amount
    FROM (SELECT DISTINCT cust_id FROM cardholders WHERE cust_id IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT cust_id, card_number FROM cards) USING (cust_id)
    LEFT JOIN (SELECT DISTINCT * FROM card_transactions) ON credit_card_id = card_number
    GROUP BY cust_id
"""

CARD_MONTHS_OVER_LIMIT = f"""
    SELECT card_number, date_trunc('month', paid_at)::DATE AS month_start, credit_limit,
           count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS net_spend
    FROM (SELECT DISTINCT *, {AMOUNT} AS amount, {PAID_AT} AS paid_at FROM card_transactions)
    JOIN (SELECT card_number, max({parse_digits("credit_limit", 12)}) AS credit_limit FROM cards GROUP BY 1)
        ON credit_card_id = card_number
    WHERE amount IS NOT NULL AND paid_at IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING net_spend > credit_limit
"""


def _key_audit_sql(table: str, column: str, parent_keys_sql: str | None = None) -> str:
    orphans = f"coalesce(sum(n) FILTER (value NOT IN ({parent_keys_sql} EXCEPT SELECT NULL) AND value IS NOT NULL), 0)"
    return f"""
        SELECT '{table}.{column}' AS key_column, coalesce(sum(n), 0)::BIGINT AS row_count,
               coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
               count(value) AS distinct_values, count(value) FILTER (n > 1) AS repeated_values,
               coalesce(max(n) FILTER (value IS NOT NULL), 0) AS max_rows_per_value,
               ({orphans if parent_keys_sql else "NULL"})::BIGINT AS orphan_rows
        FROM (SELECT {column} AS value, count(*) AS n FROM {table} GROUP BY 1)
    """


CARD_KEY_AUDIT = " UNION ALL ".join(
    [
        _key_audit_sql("cardholders", "cust_id"),
        _key_audit_sql("cards", "card_number"),
        _key_audit_sql("card_transactions", "transaction_id"),
        _key_audit_sql("cards", "cust_id", "SELECT cust_id FROM cardholders"),
        _key_audit_sql(
            "card_transactions", "credit_card_id", "SELECT card_number FROM cards"
        ),
        _key_audit_sql(
            "fraud_flags",
            "transaction_id",
            "SELECT transaction_id FROM card_transactions",
        ),
    ]
)


def _key_repairs_sql(table: str, column: str, parent_keys_sql: str) -> str:
    return f"""
        SELECT '{table}.{column}' AS key_column, written, min(known) AS repaired, row_count
        FROM (SELECT {column} AS written, count(*) AS row_count FROM {table} GROUP BY 1)
        JOIN ({parent_keys_sql}) AS k(known)
            ON upper(regexp_replace(written, '[ -]', '', 'g')) = upper(regexp_replace(known, '[ -]', '', 'g'))
        GROUP BY written, row_count
        HAVING count(DISTINCT known) = 1 AND repaired <> written
    """


CARD_KEY_REPAIRS = " UNION ALL ".join(
    [
        _key_repairs_sql("cards", "cust_id", "SELECT cust_id FROM cardholders"),
        _key_repairs_sql(
            "card_transactions", "credit_card_id", "SELECT card_number FROM cards"
        ),
        _key_repairs_sql(
            "fraud_flags",
            "transaction_id",
            "SELECT transaction_id FROM card_transactions",
        ),
    ]
)

TRANSACTION_CARD_VELOCITY = f"""
    SELECT * EXCLUDE (paid, amount), paid - max(paid) OVER ever AS seconds_since_previous,
           count(*) OVER one_day AS count_24h, coalesce(sum(amount) OVER one_day, 0) AS amount_24h,
           count(*) OVER thirty_days AS count_30d, coalesce(sum(amount) OVER thirty_days, 0) AS amount_30d
    FROM (SELECT DISTINCT *, epoch({PAID_AT})::BIGINT AS paid, {AMOUNT} AS amount FROM card_transactions)
    WHERE credit_card_id IS NOT NULL AND paid IS NOT NULL AND amount IS NOT NULL
    WINDOW ever AS (PARTITION BY credit_card_id ORDER BY paid RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           one_day AS (PARTITION BY credit_card_id ORDER BY paid RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
           thirty_days AS (PARTITION BY credit_card_id ORDER BY paid RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING)
"""
