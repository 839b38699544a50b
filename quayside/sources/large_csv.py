"""Split large CSV files into small chunks, with multiple tasks processing each file in parallel.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell whether it is
inside a quoted field. Here, a first pass summarizes how each block of lines changes the quote state, which
resolves the state for all blocks, and a second pass splits the file at the first record boundary of each block
(the two-pass approach in Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_if,
    first,
    floor,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from quayside.functions.csv_text import DIALECT, to_standard_dialect, has_unclosed_quote
from quayside.scratch import intermediate_folder, materialize, release
from quayside.session import scoped_settings

SPLIT_BYTES = 32 * 1024**2
LINES_PER_BLOCK = 500
# Chunks written as separate files are larger than chunks stored as rows.
LINES_PER_FILE = 20_000
MAX_LINES_PER_RECORD = 250_000

# Parquet options for rows that contain whole files. The defaults are tuned for small values and make writers
# and readers buffer hundreds of megabytes of text in memory.
WHOLE_FILE_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 1024**2,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}

_BLOCK_KEY = ["path", "split", "block"]


def split_into_chunks(
    lines_df: DataFrame,
    multiline: bool = True,
    split_bytes: int = SPLIT_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
    separator: str = DIALECT["sep"],
    escape: str = DIALECT["escape"],
) -> DataFrame:
    """Split files at record boundaries into chunks that each start with the file's header line.

    ``lines_df`` must come from ``spark.read.text(..., lineSep="\\n")``. Returns ``path``, ``modified``,
    ``piece`` (the 1-based chunk number within the file) and ``text``. Chunk boundaries are deterministic. Without
    ``multiline``, every line is a record. With it, a file in which a quote stays open beyond the maximum chunk
    size yields a single chunk with null text.
    """
    with scoped_settings(lines_df.sparkSession, _split_size_settings(split_bytes)):
        normalized_line = to_standard_dialect(col("value"), separator, escape)
        indexed_df = _index_lines_with_quote_state(
            lines_df, normalized_line, lines_per_block, multiline
        )
        boundaries_df = materialize(
            _find_chunk_boundaries(indexed_df, MAX_LINES_PER_RECORD // lines_per_block),
            "csv-cuts",
        )
        unsplittable_df = (
            boundaries_df.filter("runaway")
            .select("path", lit(1).alias("piece"), "modified")
            .distinct()
        )
        chunks_df = _assemble_chunks(
            indexed_df, boundaries_df.filter("NOT runaway")
        ).unionByName(unsplittable_df, allowMissingColumns=True)
        chunks_df = materialize(chunks_df, "csv-pieces", **WHOLE_FILE_PARQUET_OPTIONS)
    release(boundaries_df)
    return chunks_df


def read_in_parallel(
    spark: SparkSession,
    path: str,
    read_fn: Callable[[str], DataFrame],
    separator: str,
    escape: str,
) -> DataFrame:
    """Parallelize ``read_fn(path)`` for a CSV reader that uses one task per file.

    Files larger than an input split are first rewritten as many small files. Unsplittable files are read whole.
    """
    is_large = col("_metadata.file_size") > SPLIT_BYTES
    lines_df = spark.read.text(path, lineSep="\n").filter(is_large)
    if lines_df.isEmpty():
        return read_fn(path)
    chunks_df = split_into_chunks(
        lines_df, True, SPLIT_BYTES, LINES_PER_FILE, separator, escape
    )
    unsplittable_paths = [
        row.path
        for row in chunks_df.filter(col("text").isNull()).select("path").collect()
    ]
    chunks_path = intermediate_folder(spark, "csv-files")
    chunks_df.select("text").dropna().write.option("maxRecordsPerFile", 1).text(
        chunks_path
    )
    release(chunks_df)
    return (
        read_fn(path)
        .filter(~is_large | col("_metadata.file_path").isin(unsplittable_paths))
        .union(read_fn(chunks_path))
    )


def _split_size_settings(split_bytes: int) -> dict[str, str]:
    # Without these settings, split size depends on cluster size and a task may read multiple splits.
    return dict.fromkeys(
        ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"],
        str(split_bytes),
    )


def _index_lines_with_quote_state(
    lines_df: DataFrame, normalized_line: Column, lines_per_block: int, multiline: bool
) -> DataFrame:
    """Index each line and flag whether it ends in quotes when starting outside (``opens``) or inside (``stays``)."""
    text = col("value")
    split_offset = col("_metadata.file_block_start")
    stays_quoted = ~normalized_line.contains('"') | has_unclosed_quote(
        concat(lit('"'), normalized_line)
    )
    indexed_df = lines_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time").alias("modified"),
        split_offset.alias("split"),
        # The lower 33 bits of this ID are the row number within the partition.
        (monotonically_increasing_id() % 2**33).alias("line"),
        concat(text, lit("\n")).alias("text"),
        (lit(multiline) & has_unclosed_quote(normalized_line)).alias("opens"),
        (lit(multiline) & stays_quoted).alias("stays"),
        when((split_offset == 0) & ~text.isin("", "\r"), concat(text, lit("\n"))).alias(
            "early_text"
        ),
    )
    return indexed_df.withColumn("block", floor(col("line") / lines_per_block))


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Compute whether each block ``resets`` the quote state to unquoted, and how many times it then ``flips`` it."""
    line_number = col("line")
    opens_quote = col("opens")
    stays_quoted = col("stays")
    blocks_df = lines_df.groupBy(*_BLOCK_KEY, "modified").agg(
        F.min(line_number).alias("first_line"),
        F.min(when(~stays_quoted, line_number)).alias("first_close"),
        # If a line's end state does not depend on its start state, all earlier lines are irrelevant.
        F.max(when(opens_quote == stays_quoted, line_number)).alias("last_reset"),
        collect_list(when(opens_quote, line_number)).alias("openings"),
        min_by("early_text", when(col("early_text").isNotNull(), line_number)).alias(
            "first_text"
        ),
    )
    flip_count = array_size(
        F.filter(
            "openings", lambda opening_line: opening_line >= zeroifnull("last_reset")
        )
    )
    return blocks_df.withColumns(
        {"resets": col("last_reset").isNotNull(), "flips": flip_count}
    )


def _find_chunk_boundaries(lines_df: DataFrame, max_blocks: int) -> DataFrame:
    """For each block, find the line that starts a new chunk (``cut``), if any, and the chunk number (``piece``).

    All blocks of a file are flagged as ``runaway`` if any of its chunks spans more than ``max_blocks`` blocks.
    """
    file_window = Window.partitionBy("path").orderBy("split", "block")
    reset_window = Window.partitionBy("path", "resets_so_far").orderBy("split", "block")
    blocks_df = (
        _summarize_blocks(lines_df)
        .withColumn("resets_so_far", count_if("resets").over(file_window))
        .withColumn("ends_inside", F.sum("flips").over(reset_window) % 2 == 1)
    )
    boundary = when(
        lag("ends_inside").over(file_window), col("first_close") + 1
    ).otherwise(col("first_line"))
    header = first("first_text", ignorenulls=True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Keep leading empty lines with the header, so that the first chunk always contains the header.
    boundary = when(
        header.isNotNull() | (row_number().over(file_window) == 1), boundary
    )
    boundaries_df = blocks_df.select(
        *_BLOCK_KEY, "modified", boundary.alias("cut"), header.alias("header")
    )
    boundaries_df = boundaries_df.withColumn("piece", count("cut").over(file_window))
    boundaries_df = boundaries_df.withColumn(
        "blocks", count("*").over(Window.partitionBy("path", "piece"))
    )
    return boundaries_df.withColumn(
        "runaway", F.max("blocks").over(Window.partitionBy("path")) > max_blocks
    )


def _assemble_chunks(lines_df: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    chunk_number = when(col("line") < col("cut"), col("piece") - 1).otherwise(
        col("piece")
    )
    chunk_lines_df = lines_df.join(boundaries_df.drop("modified"), _BLOCK_KEY)
    chunk_lines_df = chunk_lines_df.select(
        "path", "modified", chunk_number.alias("piece"), "split", "line", "text"
    )
    # Header rows have a null split and line, so they sort first within their chunk.
    headers_df = boundaries_df.filter(col("cut").isNotNull()).select(
        "path", "piece", col("header").alias("text")
    )
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))["text"]
    grouped_lines = chunk_lines_df.unionByName(
        headers_df, allowMissingColumns=True
    ).groupBy("path", "piece")
    chunks_df = grouped_lines.agg(
        F.max("modified").alias("modified"), array_join(sorted_lines, "").alias("text")
    )
    # Drop header-only chunks, which can occur when a boundary falls after the last line of a block.
    return chunks_df.filter(col("modified").isNotNull())
