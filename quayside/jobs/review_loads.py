"""Load and report jobs for the delivered review CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.parsing import parse_integer
from quayside.jobs.intake import ingest_csv
from quayside.operators.sketches import approx_quantiles
from quayside.schemas import REVIEWS
from quayside.sinks.files import (
    resolve_output_folder,
    overwrite_and_reload,
    stores_result,
)
from quayside.sources.deliveries import read_csv_files
from quayside.sources.files import CORRUPT_RECORD
from quayside.storage import join_path


@stores_result
def review_csv_typed_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert the review files to typed Parquet in ``<output>/reviews``, so that they are parsed only once.

    ``is_malformed`` flags records with the wrong number of fields or an unparseable id or score. Their
    successfully parsed values are preserved.
    """
    output = resolve_output_folder(spark, output, "typed-reviews")
    typed_columns = {
        name: parse_integer(col(name), REVIEWS[name].dataType.simpleString())
        for name in ("review_id", "score")
    }
    is_malformed = col(CORRUPT_RECORD).isNotNull()
    for name, parsed_value in typed_columns.items():
        is_malformed |= col(name).isNotNull() & parsed_value.isNull()
    records = ingest_csv(read_csv_files(spark, folder, "reviews"), "reviews", output)
    reviews = records.withColumns({**typed_columns, "is_malformed": is_malformed})
    return overwrite_and_reload(
        reviews.drop(CORRUPT_RECORD), join_path(output, "reviews")
    )


def review_score_quartiles(
    spark: SparkSession, folder: str, output: str | None = None, rank_error: float = 0.1
) -> DataFrame:
    """Compute approximate quartiles of the delivered scores, including out-of-range values."""
    records = ingest_csv(read_csv_files(spark, folder, "reviews"), "reviews", output)
    scores = records.select(parse_integer(col("score")).alias("score"))
    return approx_quantiles(scores, "score", rank_error).select(
        "probability", "quantile"
    )
