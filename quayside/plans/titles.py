"""Reports on the catalogue of movies and TV shows.

Unless a function says that it splits lists, ``country`` is used as is: "France, Spain" counts as a single value.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    trunc,
    when,
)

from quayside.functions.arrays import split_list
from quayside.functions.parsing import is_blank, parse_written_date, replace_null_marker
from quayside.operators.aggregates import pivot_count
from quayside.operators.graph import shared_group_pagerank
from quayside.operators.pairs import frequent_cross_pairs
from quayside.operators.profiling import profile_columns
from quayside.operators.ranking import add_row_numbers, top_k_per_group
from quayside.sources.tables import read_table, read_titles

log = logging.getLogger(__name__)


def _read_dated_titles(spark: SparkSession, folder: str) -> DataFrame:
    return read_titles(spark, folder).withColumn(
        "date_added", parse_written_date(col("date_added"))
    )


def title_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """Return up to ``rows`` raw catalogue rows. Spark stops scanning once it reaches the limit."""
    return read_table(spark, folder, "titles").limit(rows)


def title_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness and cardinality of each raw column, to help choose its data type."""
    return profile_columns(read_table(spark, folder, "titles"))


def title_dates_parsed(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return each title's raw and parsed date, with the status "parsed", "missing" or "rejected".

    The number of rejected dates is logged; with ``strict``, any rejected date raises a ``ValueError``.
    """
    date_text = col("date_text")
    dates_df = read_table(spark, folder, "titles").select(
        "show_id", col("date_added").alias("date_text")
    )
    status = (
        when(col("date_added").isNotNull(), "parsed")
        .when(~is_blank(replace_null_marker(date_text)), "rejected")
        .otherwise("missing")
    )
    dates_df = dates_df.withColumn(
        "date_added", parse_written_date(date_text)
    ).withColumn("status", status)

    rejected_count, example = (
        dates_df.filter(col("status") == "rejected")
        .agg(count("*"), F.min(date_text))
        .first()
    )
    if rejected_count:
        message = f"rejected dates: {rejected_count}, such as {example!r}"
        if strict:
            raise ValueError(message)
        log.warning(message)
    else:
        log.info("rejected dates: 0")
    return dates_df


def title_country_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot title counts per country into movie and TV show columns, sorted by ascending movie count."""
    pivot_columns = {"Movie": "movie", "TV Show": "tv_show"}
    counts_df = pivot_count(
        read_titles(spark, folder), "country", "show_type", "show_id", pivot_columns
    )
    return counts_df.orderBy("movie", "country")


def title_pivot_discovered(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot title counts per country on every show type in the data, which exposes inconsistent spellings."""
    return pivot_count(read_titles(spark, folder), "country", "show_type", "show_id")


def title_country_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Assign row numbers to titles within each country, ordered by date added and then title, nulls first."""
    titles_df = _read_dated_titles(spark, folder).select(
        "title", "country", "date_added"
    )
    return add_row_numbers(
        titles_df, ["country"], ["date_added", "title"], "row_number"
    )


def title_newest_per_country(
    spark: SparkSession, folder: str, top: int = 5
) -> DataFrame:
    """Return the ``top`` most recently added titles per country, after deduplicating rows."""
    titles_df = _read_dated_titles(spark, folder).select(
        "country", "show_id", "title", "date_added"
    )
    candidates_df = titles_df.dropna(subset=["country", "date_added"]).distinct()
    recency_order = [
        desc("date_added"),
        asc_nulls_last("show_id"),
        asc_nulls_last("title"),
    ]
    ranked_df = top_k_per_group(
        candidates_df, ["country"], recency_order, top, "recency_rank"
    )
    return ranked_df.select("country", "recency_rank", "show_id", "title", "date_added")


def title_monthly_additions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the titles added per show type and month, with a running total."""
    month = trunc("date_added", "month").alias("month_start")
    counts_df = (
        _read_dated_titles(spark, folder)
        .groupBy("show_type", month)
        .agg(count("date_added").alias("titles_added"))
    )
    # Each window partition has only one row per month, regardless of the number of titles.
    running_total = F.sum("titles_added").over(
        Window.partitionBy("show_type").orderBy("month_start")
    )
    return counts_df.filter(col("titles_added") > 0).withColumn(
        "running_total", running_total
    )


def title_genres_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct titles and movies per country and genre.

    Both lists are split, so a co-production counts toward each of its countries.
    """
    exploded_df = (
        read_titles(spark, folder)
        .filter(col("show_id").isNotNull())
        .withColumn("country", explode(split_list(col("country"))))
        .withColumn("genre", explode(split_list(col("listed_in"))))
    )
    shows_df = exploded_df.groupBy("country", "genre", "show_id").agg(
        F.max(col("show_type") == "Movie").alias("is_movie")
    )
    return shows_df.groupBy("country", "genre").agg(
        count("*").alias("title_count"), count_if("is_movie").alias("movie_count")
    )


def title_director_cast_pairs(
    spark: SparkSession, folder: str, min_titles: int = 2
) -> DataFrame:
    """Return the director-performer pairs credited together on at least ``min_titles`` distinct titles."""
    credits_df = (
        read_titles(spark, folder)
        .filter(col("show_id").isNotNull())
        .withColumns(
            {
                "director": split_list(col("director")),
                "performer": split_list(col("cast_members")),
            }
        )
    )
    pairs_df = frequent_cross_pairs(
        credits_df, "show_id", "director", "performer", min_titles
    )
    return pairs_df.withColumnRenamed("support", "title_count")


def cast_influence_rank(
    spark: SparkSession, folder: str, iterations: int = 10
) -> DataFrame:
    """Compute each performer's co-star count and PageRank in the cast co-occurrence graph."""
    casts_df = read_titles(spark, folder).select(
        split_list(col("cast_members")).alias("items")
    )
    return shared_group_pagerank(casts_df, iterations).toDF(
        "performer", "partner_count", "influence"
    )
