"""Declared schemas of the datasets. The sources enforce no constraints, so every field is nullable."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()


def record(**fields: DataType) -> StructType:
    """Build a struct type from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def string_struct(*names: str) -> StructType:
    """Build a struct type with a string field for each name."""
    return StructType([StructField(name, TEXT) for name in names])


TITLES = string_struct(
    "show_id",
    "show_type",
    "title",
    "director",
    "cast_members",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)

REVIEWS = record(
    review_id=LongType(),
    product_id=TEXT,
    user_id=TEXT,
    profile_name=TEXT,
    helpfulness_numerator=TEXT,
    helpfulness_denominator=TEXT,
    score=IntegerType(),
    review_time=TEXT,
    summary=TEXT,
    review_text=TEXT,
)

CARDHOLDERS = string_struct("cust_id", "age", "customer_segment")
CARDS = string_struct("card_number", "card_family", "credit_limit", "cust_id")
CARD_TRANSACTIONS = string_struct(
    "transaction_id",
    "transaction_time",
    "credit_card_id",
    "transaction_value",
    "transaction_segment",
)
FRAUD_FLAGS = string_struct("transaction_id", "fraud_flag")

LAUREATE = string_struct("firstname", "id", "motivation", "share", "surname")
PRIZES = record(
    category=TEXT,
    prize_year=DoubleType(),
    overall_motivation=TEXT,
    laureates=ArrayType(LAUREATE),
)

ANSWER = record(answer_start=LongType(), text=TEXT)
QUESTION = record(id=TEXT, question=TEXT, answers=ArrayType(ANSWER))
PARAGRAPH = record(context=TEXT, qas=ArrayType(QUESTION))
QA_ARTICLES = record(title=TEXT, paragraphs=ArrayType(PARAGRAPH))

RECIPES = record(
    recipe_id=LongType(),
    recipe_name=TEXT,
    recipe_category=TEXT,
    ingredient_parts=ArrayType(TEXT),
)

PROFILE_MESSAGES = record(
    message_id=LongType(),
    user_id=TEXT,
    sent_at=TimestampNTZType(),
    json_data=TEXT,
    user_info=MapType(TEXT, TEXT),
    number_lists=ArrayType(ArrayType(LongType())),
)

DELIVERED_FILES = record(
    file_id=LongType(),
    dataset=TEXT,
    file_name=TEXT,
    arrived_at=TimestampNTZType(),
    file_text=TEXT,
)

TABLES = {
    "titles": TITLES,
    "reviews": REVIEWS,
    "cardholders": CARDHOLDERS,
    "cards": CARDS,
    "card_transactions": CARD_TRANSACTIONS,
    "fraud_flags": FRAUD_FLAGS,
    "prizes": PRIZES,
    "qa_articles": QA_ARTICLES,
    "recipes": RECIPES,
    "profile_messages": PROFILE_MESSAGES,
    "csv_files": DELIVERED_FILES,
    "json_files": DELIVERED_FILES,
}

CARD_DATASETS = ("cardholders", "cards", "card_transactions", "fraud_flags")
# Quoted fields in these datasets may contain newlines; the card datasets have one record per line.
MULTILINE_DATASETS = ("titles", "reviews")
CSV_DATASETS = (*MULTILINE_DATASETS, *CARD_DATASETS)
JSON_DATASETS = ("prizes", "qa_articles")
