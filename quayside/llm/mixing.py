"""Mix sources to target weights with Pareto order sampling, using only built-in Spark functions.

Rosén, "On sampling with probability proportional to size" (1997): rank each unit by the odds of a uniform random
number divided by the odds of its inclusion probability, and select the units with the lowest ratios.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    lag,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quayside.llm.words import WORD_PATTERN
from quayside.operators.joins import lookup_join
from quayside.operators.ranking import add_row_numbers
from quayside.scratch import materialize, release

# Log-scale ranks are grouped into bins of this width, so only one bin per source needs to be sorted.
BIN_WIDTH = 1 / 4096
_RANDOM_BITS = 52

Weights = Sequence[float] | Mapping[str | None, float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document needed to match the given source weights.

    The total target is ``budget`` times the corpus word count. ``weights`` is either a mapping by source name
    (default 0) or a sequence assigned round-robin to the sources in code point order, nulls last. Each target is
    capped at ``max_repeats`` times the source size, and the excess is redistributed to the other sources by weight.

    Each document first gets one copy per full pass over its source that fits in the target. The remainder is
    sampled with probability proportional to size; a probability of 1 guarantees an extra copy. The sample size is
    measured in words: sampling stops at the total closest to the target, which is within half a document.
    The result is deterministic for a given ``seed`` and input.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``,
    ``copies``, ``taken`` (size times copies), and a ``fingerprint`` of id, source and text. Other columns are
    ignored. Null is treated as a regular source. A null or empty text has size 0 and gets no copies. Rows with null
    or duplicate ids are handled normally, and rows with the same id, source and text are sampled together.
    """
    sizes_df = materialize(
        docs.select("doc_id", "source", _word_count().alias("size"), _fingerprint()),
        "mix-sizes",
    )
    sizes_df = sizes_df.withColumn("group", _group())
    histogram_df = materialize(
        sizes_df.groupBy("source", "group", "size").count(), "mix-histogram"
    )
    targets_df = source_targets(histogram_df, weights, budget, max_repeats)
    sources_df = materialize(
        _with_sampling_rates(histogram_df, targets_df), "mix-sources"
    )
    release(histogram_df)

    ranked_df = lookup_join(sizes_df, sources_df, "group").withColumn(
        "rank", _pareto_rank(seed)
    )
    ranked_df = lookup_join(
        ranked_df,
        materialize(_cutoff_ranks(ranked_df), "mix-cutoffs"),
        "group",
        "left",
        source=sizes_df,
    )
    is_sampled = coalesce(col("rank") <= col("last_rank"), lit(False))
    copies = when(
        col("size") > 0, col("whole_copies") + is_sampled.cast("int")
    ).otherwise(0)
    return ranked_df.select(
        *("doc_id", "source", "size", "source_size", "target"),
        copies.cast("int").alias("copies"),
        (copies * col("size")).alias("taken"),
        "fingerprint",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``, preserving all columns."""
    plan_df = plan_mix(docs, weights, budget, max_repeats, seed).filter(
        col("copies") > 0
    )
    plan_df = materialize(
        plan_df.select("doc_id", "fingerprint", "copies").distinct(), "mix-plan"
    )
    keyed_df = docs.select("doc_id", _fingerprint(), struct("*").alias("row"))
    join_condition = keyed_df["doc_id"].eqNullSafe(plan_df["doc_id"]) & (
        keyed_df["fingerprint"] == plan_df["fingerprint"]
    )
    sampled_df = keyed_df.join(plan_df.hint("shuffle_hash"), join_condition)
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def source_targets(
    histogram_df: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> DataFrame:
    """Compute ``source_size`` and ``target`` for each ``group`` from its document ``count`` per ``size``."""
    size = col("source_size")
    weight = col("weight")
    sources_df = histogram_df.groupBy("source", "group").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sources_df = materialize(_with_weights(sources_df, weights), "mix-weights")
    max_words = size * float(max_repeats)

    # Words per unit of weight can only increase as more sources are capped, and converges in a few iterations.
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_budget = F.sum(size) * float(budget) - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_estimate = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources_df.select(
                "group",
                size,
                least(max_words, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_estimate


def _word_count() -> Column:
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")


def _fingerprint() -> Column:
    return xxhash64("doc_id", _group(), "text").alias("fingerprint")


def _group() -> Column:
    """Encode the source as a non-null join key that sorts the null source last."""
    return coalesce(concat(lit("+"), col("source")), lit("null"))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    numbered_df = add_row_numbers(
        sources_df.withColumn("all", lit(0)), ["all"], ["group"], "place"
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered_df.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_index)
    )


def _with_sampling_rates(histogram_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add ``whole_copies``, ``missing`` words, and the ``rate`` to sample them with probability min(1, rate * size)."""
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    missing_words = col("target") - whole_copies * col("source_size")
    targets_df = targets_df.withColumns(
        {"whole_copies": whole_copies, "missing": missing_words}
    )

    # Assuming probability 1 for all documents above a given size yields a lower bound on the rate; the max is exact.
    word_count = col("size") * col("count")
    size_window = Window.partitionBy("group").orderBy("size")
    guaranteed_words = col("source_size") - F.sum(word_count).over(size_window)
    sum_of_squares = F.sum(
        word_count.cast("decimal(19,0)") * col("size").cast("decimal(10,0)")
    ).over(size_window)
    bounds_df = histogram_df.join(targets_df, "group").withColumn(
        "bound", try_divide(missing_words - guaranteed_words, sum_of_squares)
    )
    return bounds_df.groupBy(*targets_df.columns).agg(F.max("bound").alias("rate"))


def _pareto_rank(seed: int) -> Column:
    """Return log(random odds / inclusion odds), which is far below 0 at probability 1 and null at probability 0."""
    resolution = 1 << _RANDOM_BITS
    uniform = (
        pmod(xxhash64("fingerprint", lit(seed)), lit(resolution)) + 0.5
    ) / resolution
    probability = col("rate") * col("size")
    # Use large but finite odds at probability 1, so those rows still spread across bins while ranking first.
    inclusion_odds = when(probability >= 1, float(resolution) ** 4).when(
        probability > 0, probability / (1 - probability)
    )
    return log(uniform / (1 - uniform) / inclusion_odds)


def _cutoff_ranks(ranked_df: DataFrame) -> DataFrame:
    """Find the cutoff ``last_rank`` per source at which the sampled word count is closest to ``missing``."""
    ranked_df = ranked_df.filter(col("rank").isNotNull()).withColumn(
        "bin", floor(col("rank") / BIN_WIDTH)
    )
    word_count = col("words")
    missing_words = col("missing")

    bins_df = ranked_df.groupBy("group", "missing", "bin").agg(
        F.sum("size").alias("words"), F.max("rank").alias("top")
    )
    bin_window = Window.partitionBy("group").orderBy("bin")
    bins_df = bins_df.withColumns(
        {
            "room": missing_words - (F.sum(word_count).over(bin_window) - word_count),
            "earlier": lag("top").over(bin_window),
        }
    )
    cutoff_bins_df = bins_df.filter(
        (col("room") > 0) & (col("room") <= word_count)
    ).select("group", "bin", "room", "earlier")

    candidates_df = ranked_df.join(cutoff_bins_df, ["group", "bin"])
    candidates_df = candidates_df.groupBy("group", "room", "earlier", "rank").agg(
        F.sum("size").alias("words")
    )
    fits_target = F.sum(word_count).over(
        Window.partitionBy("group").orderBy("rank")
    ) - word_count / 2 <= col("room")
    cutoffs_df = candidates_df.withColumn(
        "last_rank", when(fits_target, col("rank")).otherwise(col("earlier"))
    )
    return cutoffs_df.groupBy("group").agg(F.max("last_rank").alias("last_rank"))
