"""Reports on payment cards, cardholders, transactions and fraud investigation outcomes.

Join keys are compared exactly, and null keys never match. Row-level reports do not deduplicate their input, so
duplicate rows fan out in joins; aggregate reports count duplicate rows once.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    replace,
    struct,
    trunc,
    upper,
    when,
)

from quayside.functions.parsing import (
    SECONDS_PER_DAY,
    epoch_second,
    parse_amount,
    parse_digits,
    parse_timestamp,
)
from quayside.operators.joins import distinct_lookup_join, expanding_join, lookup_join
from quayside.operators.profiling import audit_foreign_key, repair_references
from quayside.operators.sketches import approx_quantiles
from quayside.operators.timelines import with_trailing_totals
from quayside.schemas import CARD_DATASETS, CARD_TRANSACTIONS
from quayside.sources.tables import read_table

# Flag value for confirmed fraud. "0" means cleared, and null means the investigation is still open.
CONFIRMED_FRAUD_FLAG = "1"

MONEY_TOTAL_TYPE = "decimal(28,2)"

VELOCITY_SPANS = {"24h": SECONDS_PER_DAY, "30d": 30 * SECONDS_PER_DAY}

# (parent key, foreign key) pairs.
FOREIGN_KEYS = (
    ("cardholders.cust_id", "cards.cust_id"),
    ("cards.card_number", "card_transactions.credit_card_id"),
    ("card_transactions.transaction_id", "fraud_flags.transaction_id"),
)


def amount() -> Column:
    """Parse the transaction value as a decimal, returning null if it is invalid."""
    return parse_amount(col("transaction_value"))


def paid_at() -> Column:
    """Parse the transaction time as a timestamp, returning null if it is invalid."""
    return parse_timestamp(col("transaction_time"))


def join_cardholders(cards: DataFrame, holders: DataFrame) -> DataFrame:
    """Inner join cards to their cardholders on ``cust_id``."""
    return cards.join(holders, "cust_id")


def filter_flagged(transactions: DataFrame, flags: DataFrame) -> DataFrame:
    """Return transactions that have a non-null fraud flag (cleared or confirmed), joined to that flag."""
    return transactions.join(
        flags.filter(col("fraud_flag").isNotNull()), "transaction_id"
    )


def flagged_with_customers(
    holders: DataFrame, cards: DataFrame, transactions: DataFrame, flags: DataFrame
) -> DataFrame:
    """Join each flagged transaction to its card and cardholder.

    Flags are joined first and cardholders last, so only the few flagged transactions reach the later joins and
    fan-out from duplicate customer rows is limited to those transactions.
    """
    flagged = cards.join(
        filter_flagged(transactions, flags), col("card_number") == col("credit_card_id")
    )
    columns = dict.fromkeys(
        ["cust_id", *cards.columns, *holders.columns, *flagged.columns]
    )
    return join_cardholders(flagged, holders).select(*columns)


def mark_fraud(
    df: DataFrame, flags: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows and add ``is_fraud``, which is true if any flag confirms the transaction as fraud.

    If ``df`` is expensive to compute, pass the transaction scan it derives from as ``source``.
    """
    confirmed = (
        flags.filter(col("fraud_flag") == CONFIRMED_FRAUD_FLAG)
        .select("transaction_id")
        .distinct()
    )
    confirmed = confirmed.withColumn("is_fraud", lit(True))
    return distinct_lookup_join(
        df, confirmed, "transaction_id", "left", source=source
    ).fillna({"is_fraud": False})


def fraud_rates(
    holders: DataFrame, cards: DataFrame, transactions: DataFrame, flags: DataFrame
) -> DataFrame:
    """Compute the distinct transaction ID count and confirmed fraud rate by customer segment and merchant segment."""
    card_owners = cards.select(
        col("card_number").alias("credit_card_id"), "cust_id"
    ).distinct()
    customer_segments = holders.select("cust_id", "customer_segment").distinct()
    card_segments = (
        join_cardholders(card_owners, customer_segments).drop("cust_id").distinct()
    )

    group_cols = ["customer_segment", "transaction_segment"]
    transactions = transactions.filter(col("transaction_id").isNotNull())
    segmented_transactions = transactions.join(card_segments, "credit_card_id").select(
        *group_cols, "transaction_id"
    )
    counts = (
        mark_fraud(segmented_transactions, flags, transactions)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("transaction_count"),
            count_if("is_fraud").alias("fraud_count"),
        )
    )
    return counts.withColumn(
        "fraud_rate", col("fraud_count") / col("transaction_count")
    )


def fraud_exposure(
    holders: DataFrame, cards: DataFrame, transactions: DataFrame, flags: DataFrame
) -> DataFrame:
    """Aggregate distinct cards, distinct transactions and confirmed fraud per customer, defaulting to zero."""
    labeled_transactions = mark_fraud(
        transactions.filter(col("credit_card_id").isNotNull()), flags
    )
    # Pre-aggregate to one row per card so that high-volume cards do not skew the join on card number.
    card_totals = labeled_transactions.groupBy(
        col("credit_card_id").alias("card_number")
    ).agg(
        count("*").alias("transactions"),
        count_if("is_fraud").alias("frauds"),
        F.sum(when(col("is_fraud"), amount())).alias("lost"),
    )

    cards = cards.select("card_number", "cust_id").dropna()
    totals = (
        lookup_join(cards.distinct(), card_totals, "card_number", "left", source=cards)
        .groupBy("cust_id")
        .agg(
            count("*").alias("card_count"),
            F.sum("transactions").alias("transaction_count"),
            F.sum("frauds").alias("fraud_count"),
            F.sum("lost").cast(MONEY_TOTAL_TYPE).alias("fraud_amount"),
        )
    )
    return (
        holders.select("cust_id")
        .dropna()
        .distinct()
        .join(totals, "cust_id", "left")
        .fillna(0)
    )


def monthly_spending(transactions: DataFrame) -> DataFrame:
    """Compute the distinct transaction count and net spend per card and month, skipping invalid times and amounts."""
    payments = transactions.distinct().withColumn(
        "month_start", trunc(paid_at().cast("date"), "month")
    )
    # Exclude invalid rows by nulling their amount: a filter would be pushed down and parse every row twice.
    payments = payments.withColumn(
        "amount", when(col("month_start").isNotNull(), amount())
    )
    spending = payments.groupBy(
        col("credit_card_id").alias("card_number"), "month_start"
    ).agg(
        count("amount").alias("transaction_count"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("net_spend"),
    )
    return spending.filter(col("transaction_count") > 0)


def cards_with_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards joined to their cardholder's age and segment."""
    return join_cardholders(
        read_table(spark, folder, "cards"), read_table(spark, folder, "cardholders")
    )


def transactions_with_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Left join transactions to all of their fraud flags; uninvestigated transactions get a null flag."""
    transactions = read_table(spark, folder, "card_transactions")
    flags = read_table(spark, folder, "fraud_flags")
    return expanding_join(transactions, flags, "transaction_id")


def flagged_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions that an investigation has cleared or confirmed as fraud."""
    return filter_flagged(
        read_table(spark, folder, "card_transactions"),
        read_table(spark, folder, "fraud_flags"),
    )


def fraud_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confirmed fraud rate by customer segment and merchant segment."""
    return fraud_rates(*(read_table(spark, folder, name) for name in CARD_DATASETS))


def customer_fraud_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize cards, transactions and confirmed fraud per customer. A shared card counts for each holder."""
    return fraud_exposure(*(read_table(spark, folder, name) for name in CARD_DATASETS))


def card_months_over_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months in which a card's spending, net of refunds, exceeded its highest recorded credit limit."""
    spending = monthly_spending(read_table(spark, folder, "card_transactions"))
    by_card = read_table(spark, folder, "cards").groupBy("card_number")
    limits = by_card.agg(
        F.max(parse_digits(col("credit_limit"), 12)).alias("credit_limit")
    )
    over_limit = spending.join(limits, "card_number").filter(
        col("net_spend") > col("credit_limit")
    )
    return over_limit.select(
        "card_number", "month_start", "credit_limit", "transaction_count", "net_spend"
    )


def _read_key_column(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table, column = name.split(".")
    return read_table(spark, folder, table).select(column)


def card_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the card tables for null, duplicate and orphaned keys, which cause joins to drop rows or fan out."""
    read_keys = partial(_read_key_column, spark, folder)
    audits = [
        audit_foreign_key(read_keys(pk), read_keys(fk), pk, fk)
        for pk, fk in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, audits)


def card_key_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest repairs for orphaned foreign keys that match exactly one parent key, ignoring case, spaces and hyphens."""

    def normalize(value: Column) -> Column:
        return upper(replace(replace(value, lit(" ")), lit("-")))

    def find_repairs(pk: str, fk: str) -> DataFrame:
        repairs = repair_references(
            _read_key_column(spark, folder, pk),
            _read_key_column(spark, folder, fk),
            normalize,
        )
        return repairs.select(lit(fk).alias("key_column"), "*")

    return reduce(DataFrame.union, (find_repairs(pk, fk) for pk, fk in FOREIGN_KEYS))


def transaction_quartiles_by_segment(
    spark: SparkSession, folder: str, rank_error: float = 0.01
) -> DataFrame:
    """Compute approximate quartiles of transaction amounts per merchant segment."""
    transactions = read_table(spark, folder, "card_transactions").withColumn(
        "amount", amount()
    )
    quartiles = approx_quantiles(
        transactions, "amount", rank_error, by=["transaction_segment"]
    )
    return quartiles.withColumnRenamed("value_count", "amount_count")


def transaction_card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute card velocity per payment: time since the previous payment and trailing 24-hour and 30-day totals.

    A payment is a distinct transaction row with a non-null card ID and a valid amount and timestamp. Only strictly
    earlier payments count, so payments in the same second are excluded from each other's windows.
    """
    payments = read_table(spark, folder, "card_transactions").distinct()
    parsed = struct(paid_at().alias("time"), amount().alias("amount"))
    payments = payments.select("*", inline(array(parsed))).dropna(
        subset=["credit_card_id", "time", "amount"]
    )
    payments = payments.withColumn("second", epoch_second(col("time")))
    totals = [
        (f"count_{span}", col(f"amount_{span}").cast(MONEY_TOTAL_TYPE))
        for span in VELOCITY_SPANS
    ]
    return with_trailing_totals(
        payments, "credit_card_id", "amount", VELOCITY_SPANS
    ).select(
        *CARD_TRANSACTIONS.names,
        (col("second") - col("previous_second")).alias("seconds_since_previous"),
        *(column for pair in totals for column in pair),
    )
