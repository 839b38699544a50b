"""Pack tokenized documents into fixed-length training sequences."""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from quayside.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    positions_in_runs,
)
from quayside.llm.batches import lists, slice_batches
from quayside.llm.corpus import join_annotations
from quayside.llm.packing_plan import Pattern, plan_sequences
from quayside.llm.tokens import (
    Encoder,
    WordCachingEncoder,
    supports_word_caching,
    read_tokenizer,
)
from quayside.operators.ranking import add_row_numbers
from quayside.scratch import materialize

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
)
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "first_offset",
    "copies",
)


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    tokenizer: str | None = None,
    eos_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents, split them into pieces, and assign each piece to a sequence of ``window`` tokens.

    Each document is encoded as the token ids of its ``text`` followed by ``eos_id``, and is split only as needed:
    into full windows and one remainder. ``plan_sequences`` packs the piece lengths, and the n-th piece of a given
    length fills the n-th slot for that length. Gaps that no piece fits are padded instead of splitting further.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, ``ids_crc32`` (of the ids
    as little-endian 32-bit integers), ``doc_tokens``, ``ids`` if ``keep_ids`` is set, a 0-based ``sequence_id``,
    and the ``offset`` in that sequence, without gaps. Other columns are ignored. A null or empty text is encoded
    as just ``eos_id``. Rows with null or duplicate ids are still packed, and the output is deterministic.
    """
    if window < 1:
        raise ValueError("a window needs room for at least one id")
    pieces_df = _split_into_pieces(
        docs, window, read_tokenizer(tokenizer), eos_id, keep_ids
    )
    materialized_df = materialize(
        pieces_df.withColumn("key", monotonically_increasing_id()), "pieces"
    )
    # Drop the token ids before ranking, since they account for nearly all of the data.
    assigned_df = _place(materialized_df.drop("ids"), window)
    assigned_df = (
        join_annotations(materialized_df.select("key", "ids"), assigned_df)
        if keep_ids
        else assigned_df
    )
    return assigned_df.select(*pieces_df.columns, "sequence_id", "offset")


def assemble_sequences(
    pieces_df: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` in order, returning ``ids``, piece ``offsets`` and ``padding``.

    Sequences are padded to ``window`` unless their length is a power of two, which fits a batch of shorter sequences.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("filled")
    )
    padding = (
        when(bit_count("filled") == 1, 0).otherwise(window - col("filled")).cast("int")
    )
    ids = concat(flatten("pieces.ids"), array_repeat(lit(pad_id), padding))
    offsets = col("pieces.offset")
    return sequences_df.select(
        "sequence_id",
        ids.alias("ids"),
        offsets.alias("offsets"),
        padding.alias("padding"),
    )


def _split_into_pieces(
    docs: DataFrame, window: int, tokenizer_definition: str, eos_id: int, keep_ids: bool
) -> DataFrame:
    encoder_type = (
        WordCachingEncoder if supports_word_caching(tokenizer_definition) else Encoder
    )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text"):
            encoder = encoder or encoder_type(tokenizer_definition)
            token_counts, ids = encoder.encode(batch["text"])
            ids, token_counts = (
                np.insert(ids, np.cumsum(token_counts), eos_id).astype(
                    "<u4", copy=False
                ),
                token_counts + 1,
            )
            doc_indices = sizes_to_row_indices(-(-token_counts // window))
            starts = positions_in_runs(doc_indices) * window
            lengths = np.minimum(token_counts[doc_indices] - starts, window)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(piece)
                    for piece in np.split(ids, sizes_to_offsets(lengths)[1:-1])
                ],
                "doc_tokens": token_counts[doc_indices],
            }
            yield pa.record_batch(
                columns | {"ids": lists(lengths, ids.astype(np.int32))}
                if keep_ids
                else columns
            )

    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), col("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_and_split,
        f"{_PIECES_SCHEMA}, ids array<int>" if keep_ids else _PIECES_SCHEMA,
    )


def _place(pieces_df: DataFrame, window: int) -> DataFrame:
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces_df.groupBy("length").count().collect():
        histogram[length] = count
    # Safe to broadcast: the size of the slot table is bounded by the window, regardless of corpus size.
    slots_df = broadcast(
        _build_slots(pieces_df.sparkSession, plan_sequences(histogram))
    )

    ranked_df = add_row_numbers(
        pieces_df, ["length"], ["doc_id", "start", "ids_crc32", "doc_tokens"], "rank"
    )
    rank, length = col("rank"), col("length")
    join_condition = (length == col("slot_length")) & rank.between(
        col("first_rank"), col("last_rank")
    )
    position_columns = {
        "sequence_id": expr("first_sequence + turn div copies"),
        "offset": col("first_offset") + col("turn") % col("copies") * length,
    }
    return (
        ranked_df.join(slots_df, join_condition)
        .withColumn("turn", rank - col("first_rank"))
        .withColumns(position_columns)
    )


def _build_slots(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build one row per length in each pattern, with its piece rank range and starting sequence id and offset."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in pattern:
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + count * copies,
                    sequence_id,
                    offset,
                    copies,
                )
            )
            assigned_counts[length] += count * copies
            offset += length * copies
        sequence_id += count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
