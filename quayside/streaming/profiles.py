"""Streaming jobs for the profile message feed, which may contain late or duplicate messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.json_text import json_members
from quayside.plans.profiles import PERSON_FIELDS, latest_profiles
from quayside.scratch import cached
from quayside.sinks.files import resolve_output_folder, stores_result
from quayside.sources.tables import stream_table
from quayside.storage import join_path, read_or_empty
from quayside.streaming.runner import run_stream
from quayside.streaming.state import deduplicate_stream
from quayside.streaming.tables import MergeOnReadTable, append_batch


@stores_result
def stream_profile_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_files: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append deduplicated messages to ``<output>/profiles``, with name and age parsed from the JSON payload.

    Messages without a valid JSON object are written to ``<output>/quarantine`` with their raw payload.
    """
    output = resolve_output_folder(spark, output, "profile-ingest")
    profiles_path = join_path(output, "profiles")
    envelope_columns = ["message_id", "user_id", "sent_at"]
    raw_df = stream_table(spark, folder, "profile_messages", max_files).select(
        *envelope_columns, "json_data"
    )
    person = json_members(col("json_data"), PERSON_FIELDS)
    messages_df = deduplicate_stream(raw_df, ["message_id"]).withColumn(
        "person", person
    )

    def select_valid_profiles(df: DataFrame) -> DataFrame:
        return df.filter(col("person").isNotNull()).select(
            *envelope_columns, "person.*"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_batch(select_valid_profiles(batch_df), profiles_path, batch_id)
            append_batch(
                batch_df.filter(col("person").isNull()).drop("person"),
                join_path(output, "quarantine"),
                batch_id,
            )

    run_stream(messages_df, write_batch, output, interval)
    return read_or_empty(
        spark, profiles_path, select_valid_profiles(messages_df).schema
    )


def stream_profile_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_files: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each user's latest message and its email address into ``<output>/profiles``, and return the table."""
    output = resolve_output_folder(spark, output, "profile-upsert")
    columns = [
        "user_id",
        "message_id",
        "sent_at",
        "json_data",
        col("user_info")["email"].alias("email"),
    ]
    messages_df = stream_table(spark, folder, "profile_messages", max_files).select(
        *columns
    )
    table = MergeOnReadTable(
        join_path(output, "profiles"), messages_df.schema, latest_profiles
    )
    run_stream(messages_df, table.merge, output, interval)
    return table.read(spark)
