"""DuckDB reference query for the warehouse payments table."""

from quayside.functions.expressions_sql import AMOUNT, PAID_AT
from quayside.schemas import TABLES
from quayside.sources.deliveries_sql import records_by_position_sql


def _latest_valid_records(dataset: str, condition: str = "true") -> str:
    key = TABLES[dataset].names[0]
    return f"""(
        SELECT * FROM {records_by_position_sql(dataset, "arrived_at, file_id, line_number")}
        WHERE corrupt_record IS NULL AND {key} IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY arrived_at DESC, file_id DESC, line_number DESC) = 1
    )"""


_IS_PARSEABLE = f"({AMOUNT}) IS NOT NULL AND ({PAID_AT}) IS NOT NULL"

CARD_WAREHOUSE_LOAD = f"""
    SELECT transaction_id, {PAID_AT} AS transaction_time, credit_card_id, {AMOUNT} AS amount, transaction_segment,
           card_family, cust_id, customer_segment, fraud_flag
    FROM {_latest_valid_records("card_transactions", _IS_PARSEABLE)}
    LEFT JOIN {_latest_valid_records("cards")} ON card_number = credit_card_id
    LEFT JOIN {_latest_valid_records("cardholders")} USING (cust_id)
    LEFT JOIN {_latest_valid_records("fraud_flags")} USING (transaction_id)
"""
