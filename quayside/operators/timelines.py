"""Per-key running totals, as-of joins and version histories, without sorting all of a hot key's rows in one task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    floor,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from quayside.functions.parsing import SECONDS_PER_DAY
from quayside.operators.joins import hot_keys
from quayside.operators.ranking import add_row_numbers
from quayside.scratch import materialize

# An aggregate function that can be reapplied to its own partial results, such as ``F.sum`` or ``F.max``.
Aggregator = Callable[[str], Column]

# The number of rows per key that Spark's window operator buffers before switching to a spillable sorter.
ROWS_PER_WINDOW = 4_096


def cumulative_aggregates(
    events: DataFrame, key: str, aggregators: Mapping[str, Aggregator]
) -> DataFrame:
    """Return cumulative aggregates of the named columns at each ``key`` and ``second`` that has a ``wanted`` event.

    To tolerate skew, a task sorts only one day of a key's per-second aggregates, or that key's daily aggregates.
    """

    def build_aggs(window: WindowSpec | None = None) -> list[Column]:
        return [
            (agg(col) if window is None else agg(col).over(window)).alias(col)
            for col, agg in aggregators.items()
        ]

    day = floor(F.col("second") / SECONDS_PER_DAY).alias("day")
    is_requested = F.max("wanted").alias("wanted")
    per_second = events.groupBy(key, day, "second").agg(is_requested, *build_aggs())
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_day = per_second.groupBy(key, "day").agg(is_requested, *build_aggs())
    carryover = (
        per_day.select(key, "day", "wanted", *build_aggs(prior_days_window))
        .filter("wanted")
        .drop("wanted")
    )
    # Carryover rows from prior days have a null ``second``, so they sort before the day's events.
    day_window = (
        Window.partitionBy(key, "day")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = per_second.unionByName(carryover, allowMissingColumns=True).select(
        key, "second", "wanted", *build_aggs(day_window)
    )
    return cumulative.filter("wanted").drop("wanted")


def with_trailing_totals(
    df: DataFrame, key: str, value_col: str, spans: Mapping[str, int]
) -> DataFrame:
    """Add trailing-window aggregates per ``key``, ordered by ``second``. Rows where either is null are dropped.

    ``previous_second`` is the time of the latest earlier row. For each named span, ``count_<name>`` and
    ``<value_col>_<name>`` cover the earlier rows within that many seconds. The cost is independent of the span
    length. Only hot keys are partitioned by day; all other rows are shuffled once.
    """
    df = materialize(df.filter(F.col(key).isNotNull()), "timeline")
    is_hot = F.col(key).isin(
        [hot_key.value for hot_key in hot_keys(df, key, ROWS_PER_WINDOW)]
    )
    hot_totals = _trailing_totals_by_day(df.filter(is_hot), key, value_col, spans)
    return hot_totals.unionByName(
        _trailing_totals_single_window(df.filter(~is_hot), key, value_col, spans)
    )


def _trailing_totals_single_window(
    df: DataFrame, key: str, value_col: str, spans: Mapping[str, int]
) -> DataFrame:
    """Compute each span as the difference of two running totals, since Spark recomputes sliding frames per row."""

    def preceding_window(seconds: int) -> WindowSpec:
        return (
            Window.partitionBy(key)
            .orderBy("second")
            .rangeBetween(Window.unboundedPreceding, -seconds)
        )

    prior = preceding_window(1)
    # Sums stay null until the key's first non-null value.
    zero_or_null = F.sum(value_col).over(preceding_window(0)) * 0
    totals = {"previous_second": F.max("second").over(prior)}
    for span, duration in spans.items():
        expired = preceding_window(duration + 1)
        prior_sum, expired_sum = (
            coalesce(F.sum(value_col).over(frame), zero_or_null)
            for frame in (prior, expired)
        )
        totals[f"count_{span}"] = count("*").over(prior) - count("*").over(expired)
        totals[f"{value_col}_{span}"] = prior_sum - expired_sum
    return df.withColumns(totals).filter(F.col("second").isNotNull())


def _trailing_totals_by_day(
    df: DataFrame, key: str, value_col: str, spans: Mapping[str, int]
) -> DataFrame:
    """Compute trailing totals from deltas: add each row when it enters a span and subtract it when it expires."""
    second = F.col("second")
    per_second = materialize(
        df.groupBy(key, second).agg(
            count("*").alias("count"), F.sum(value_col).alias(value_col)
        ),
        "seconds",
    )
    totals = {
        f"{measure}_{span}": (F.col(measure), span)
        for span in spans
        for measure in ("count", value_col)
    }

    def build_event(
        delay: int, signs: Mapping[str, int], update_previous: bool = False
    ) -> Column:
        deltas = (
            (measure * signs.get(span, 0)).alias(name)
            for name, (measure, span) in totals.items()
        )
        previous_second = when(lit(update_previous), second).alias("previous_second")
        return struct(
            (second + delay).alias("second"),
            lit(delay == 0).alias("wanted"),
            previous_second,
            *deltas,
        )

    expiries = (
        build_event(duration + 1, {span: -1}) for span, duration in spans.items()
    )
    events = per_second.select(
        key,
        inline(
            array(
                build_event(0, {}),
                build_event(1, dict.fromkeys(spans, 1), True),
                *expiries,
            )
        ),
    )
    running_totals = cumulative_aggregates(
        events, key, {"previous_second": F.max} | dict.fromkeys(totals, F.sum)
    )
    # Materialize the totals so that AQE can split the join if it is skewed on a single second.
    return df.join(materialize(running_totals, "trailing-totals"), [key, "second"])


def join_as_of(df: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Add the highest ``version`` with the same ``key`` and a ``second`` at or before the row's.

    The version is null if there is no match. Null keys and seconds never match, and every input row is kept.
    """
    join_keys = [key, "second"]
    probes = df.select(*join_keys, lit(True).alias("wanted"))
    events = versions.select(*join_keys, "version").unionByName(
        probes, allowMissingColumns=True
    )
    effective = cumulative_aggregates(
        events.dropna(subset=join_keys), key, {"version": F.max}
    ).dropna(subset="version")
    return df.join(materialize(effective, "versions-in-force"), join_keys, "left")


def build_version_history(
    snapshot: DataFrame, updates: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Build an SCD Type 2 history for each key, with ``version``, ``valid_from``, ``valid_to`` and ``is_current``.

    Each distinct ``snapshot`` row becomes a version 0 with a null ``valid_from``. ``updates`` has the same columns
    plus ``time_col``, which must be unique within a key. In time order, each update creates the next version,
    unless exactly one version is in effect and the update is identical to it.
    """
    columns = snapshot.columns
    content = struct(*columns).alias("content")
    snapshot = materialize(snapshot.distinct(), "original-versions")
    unique_initial = (
        snapshot.groupBy(key)
        .agg(F.max(content).alias("before"), count("*").alias("n"))
        .filter("n = 1")
    )

    numbered = add_row_numbers(
        updates.select(key, F.col(time_col).alias("valid_from"), content),
        [key],
        ["valid_from"],
        "place",
    )
    previous = _shift_row_numbers(numbered, key, "place", 1, "content").union(
        unique_initial.select(key, lit(1), "before")
    )
    with_previous = numbered.join(
        previous.withColumnRenamed("content", "before"), [key, "place"], "left"
    )
    changes = with_previous.filter(
        ~F.col("content").eqNullSafe(F.col("before"))
    ).select(key, "valid_from", "content")
    new_versions = add_row_numbers(changes, [key], ["valid_from"], "version")

    versions = new_versions.unionByName(
        snapshot.select(key, content, lit(0).alias("version")), allowMissingColumns=True
    )
    end_times = _shift_row_numbers(
        new_versions, key, "version", -1, "valid_from"
    ).withColumnRenamed("valid_from", "valid_to")
    history = versions.join(end_times, [key, "version"], "left")
    return history.select(
        "content.*",
        "version",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def _shift_row_numbers(
    df: DataFrame, key: str, row_number_col: str, offset: int, value_col: str
) -> DataFrame:
    return df.select(
        key, (F.col(row_number_col) + offset).alias(row_number_col), value_col
    )
