"""DuckDB SQL for the expected output of the transaction streaming jobs after all input is processed."""

from quayside.functions.expressions_sql import AMOUNT, PAID_AT

STREAM_TRANSACTION_DEDUPE = f"""
    SELECT transaction_id, paid_at AS transaction_time, credit_card_id, amount, transaction_segment
    FROM (SELECT DISTINCT *, {PAID_AT} AS paid_at, {AMOUNT} AS amount FROM card_transactions)
    WHERE transaction_id IS NOT NULL AND paid_at IS NOT NULL AND amount IS NOT NULL
"""

STREAM_FRAUD_ALERTS = """
    SELECT DISTINCT transaction_id, transaction_time, transaction_value, card_number, cust_id, fraud_flag
    FROM card_transactions
    JOIN fraud_flags USING (transaction_id)
    JOIN cards ON credit_card_id = card_number
    JOIN cardholders USING (cust_id)
    WHERE fraud_flag IS NOT NULL
"""
