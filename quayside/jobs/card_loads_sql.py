"""DuckDB reference queries for the card ingestion jobs."""

from quayside.schemas import CARD_DATASETS
from quayside.sources.deliveries_sql import records_by_position_sql

CUSTOMER_FRAUD_REPORT = f"""
    SELECT cust_id, card_number, card_family, credit_limit, age, customer_segment, transaction_id,
           transaction_time, credit_card_id, transaction_value, transaction_segment, fraud_flag
    FROM {records_by_position_sql("cards")}
    JOIN {records_by_position_sql("cardholders")} USING (cust_id)
    JOIN {records_by_position_sql("card_transactions")} ON credit_card_id = card_number
    JOIN {records_by_position_sql("fraud_flags")} USING (transaction_id)
    WHERE fraud_flag IS NOT NULL
"""

CARD_CSV_CORRUPT_RECORDS = " UNION ALL ".join(
    f"""
    SELECT file_id, '{dataset}' AS dataset, corrupt_record
    FROM {records_by_position_sql(dataset)} WHERE corrupt_record IS NOT NULL"""
    for dataset in CARD_DATASETS
)
