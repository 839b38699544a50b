"""Reports on the feed of reviewer profile versions, including JSON payloads, attribute maps and nested arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, ceil, col, count, flatten, inline, lit, struct

from quayside.functions.arrays import sorted_entries
from quayside.functions.json_text import json_members, json_values
from quayside.functions.reuse import with_pushdown_barrier
from quayside.operators.aggregates import collect_in_order, latest_per_key
from quayside.operators.ranking import add_row_numbers
from quayside.sources.tables import read_table

PERSON_FIELDS = ("name", "age")
ADDRESS_AND_INTEREST_PATHS = {
    "city": "$.address.city",
    "first_interest": "$.interests[0]",
    "address_json": "$.address",
}
EXAMPLE_PATHS = (
    "$.name",
    "$.age",
    "$.name.first",
    "$.address.zone",
    "$.interests",
    "$.interests[1]",
)


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_messages")


def latest_profiles(messages: DataFrame) -> DataFrame:
    """Return the latest message per user. Null timestamps sort as oldest, and the highest message ID breaks ties."""
    return latest_per_key(
        messages.filter(col("user_id").isNotNull()),
        ["user_id"],
        ["sent_at", "message_id"],
    )


def profile_json_fields(
    spark: SparkSession, folder: str, members: Sequence[str] = PERSON_FIELDS
) -> DataFrame:
    """Extract each message's top-level JSON fields as strings; all are null unless the JSON is a valid object."""
    person = with_pushdown_barrier(json_members(col("json_data"), members))
    return (
        _read_messages(spark, folder)
        .withColumn("person", person)
        .select("message_id", "person.*")
    )


def profile_json_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the city, first interest and full address from each message's nested JSON."""
    values = with_pushdown_barrier(
        json_values(col("json_data"), ADDRESS_AND_INTEREST_PATHS)
    )
    return (
        _read_messages(spark, folder)
        .withColumn("values", values)
        .select("message_id", "values.*")
    )


def profile_json_extract(
    spark: SparkSession,
    folder: str,
    paths: Sequence[str] = EXAMPLE_PATHS,
    column: str = "json_data",
) -> DataFrame:
    """Extract the value at each path from a JSON string column, returning one row per message and path.

    A JSON path is $ followed by any number of segments like .field or [0].
    """
    values = json_values(col(column), {f"at_{i}": path for i, path in enumerate(paths)})
    rows = (
        struct(lit(path).alias("path"), col(f"values.at_{i}").alias("value"))
        for i, path in enumerate(paths)
    )
    messages = _read_messages(spark, folder).withColumn(
        "values", with_pushdown_barrier(values)
    )
    return messages.select("message_id", inline(array(*rows)))


def profile_map_keys_values(spark: SparkSession, folder: str) -> DataFrame:
    """Split each message's attribute map into parallel key and value arrays, sorted by key."""
    entries = _read_messages(spark, folder).withColumn(
        "entries", sorted_entries(col("user_info"))
    )
    return entries.select(
        "message_id",
        col("entries.key").alias("extracted_keys"),
        col("entries.value").alias("extracted_values"),
    )


def profile_lists_flattened(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each message's per-visit page views into one array; the result is null if any visit is null."""
    return _read_messages(spark, folder).select(
        "message_id", flatten("number_lists").alias("numbers")
    )


def profile_lists_collected(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each user's visit arrays into a single row, ordered by message ID.

    The row grows with the user's history. Use ``profile_lists_paged`` if it may not fit in memory.
    """
    by_user = _read_messages(spark, folder).groupBy("user_id")
    return by_user.agg(
        count("number_lists").alias("list_count"),
        collect_in_order("number_lists", "message_id").alias("collected"),
    )


def profile_lists_paged(
    spark: SparkSession, folder: str, page_size: int = 1000
) -> DataFrame:
    """Paginate each user's visit arrays, ordered by message ID, so that each row fits in task memory."""
    messages = _read_messages(spark, folder).select(
        "user_id", "message_id", "number_lists"
    )
    numbered = add_row_numbers(
        messages.dropna(subset="number_lists"), ["user_id"], ["message_id"], "place"
    )
    pages = numbered.groupBy("user_id", ceil(col("place") / page_size).alias("page"))
    return pages.agg(
        count("*").alias("list_count"),
        collect_in_order("number_lists", "place").alias("collected"),
    )
