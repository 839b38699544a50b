"""Estimate from corpus statistics how much a text's terms disclose about the entities it identifies.

The measure follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). An entity mentioned in n of N documents has an information content of log(N / n). The amount a term discloses
is its pointwise mutual information (PMI) with the entity: the full content if the term occurs nowhere else.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    log2,
    md5,
    octet_length,
    unhex,
    xxhash64,
)

from quayside.llm.arrays import combine, sizes_to_row_indices, run_start_mask, find_runs
from quayside.llm.batches import lists, slice_batches, make_text_udf
from quayside.llm.exchange import Exchange, Records, buffer_records, shard_count
from quayside.llm.identifiers import canonical_entity_name, find_identifiers
from quayside.llm.words import Words, hash_ranges
from quayside.scratch import materialize, release

# Number of leading characters kept when a term is generalised to its stem.
STEM_LENGTH = 3
BYTES_PER_COUNT = 20

_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_CHARACTER_BYTES = np.array(
    [1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0) for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class Terms:
    """Runs of letters, digits and non-ASCII characters, with term and stem hashes computed after lowercasing A-Z."""

    words: Words
    hashes: np.ndarray
    stems: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Terms":
        """Tokenize a slice of texts into terms."""
        words = Words.split(texts, _IS_TERM_BYTE.take)
        data = _LOWER_CASE.take(words.data)
        stem_ends = words.starts
        for _ in range(STEM_LENGTH):
            stem_ends = np.minimum(
                stem_ends + _CHARACTER_BYTES.take(data[stem_ends]), words.ends
            )
        stems = combine(hash_ranges(data, words.starts, stem_ends), STEM_LENGTH)
        return cls(
            words,
            hash_ranges(data, words.starts, words.ends).view(np.int64),
            stems.view(np.int64),
        )

    def different(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and hashes of all terms and stems, deduplicated within each text."""
        text_indices = np.tile(self.words.owners(), 2)
        hashes = np.concatenate((self.hashes, self.stems))
        pair_hashes = combine(hashes.view(np.uint64), text_indices)
        order = np.argsort(pair_hashes)
        unique_indices = order[run_start_mask(pair_hashes[order])]
        return text_indices[unique_indices], hashes[unique_indices]


def disclosing_terms(texts: DataFrame, threshold: float, min_texts: int) -> DataFrame:
    """Return each ``text_id``'s ``terms`` and stems that disclose at least ``threshold`` of one of its entities.

    All frequencies are document frequencies over the whole corpus. A term and an entity must also co-occur in at
    least ``min_texts`` distinct texts, since any rare word appears to disclose whatever it co-occurs with by chance.
    """
    n_docs, text_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    entities_udf = make_text_udf(_extract_entities, "array<string>")
    terms_udf = make_text_udf(_extract_term_hashes, "array<bigint>")
    tagged = texts.select("text", entities_udf("text").alias("entities")).filter(
        array_size("entities") > 0
    )
    tagged = tagged.groupBy(text_id("text"), "text", "entities").agg(
        count("*").alias("copies")
    )
    tagged = materialize(tagged, "named-texts")
    entity_groups = materialize(
        _group_cooccurring_entities(tagged, min_texts), "entity-circles"
    )
    exposed = tagged.join(entity_groups, "text_id", "left_semi").select(
        "text_id", "copies", terms_udf("text").alias("terms")
    )
    exposed = materialize(exposed, "exposed-texts")
    release(tagged)
    occurrences = exposed.select("text_id", "copies", explode("terms").alias("term"))

    # Prune terms too common to reach the threshold even if all their exposed documents mentioned the same rare entity.
    terms = occurrences.groupBy("term").agg(
        F.sum("copies").alias("exposed"), count("*").alias("texts")
    )
    terms = terms.filter(col("texts") >= min_texts).join(
        _document_frequencies(texts, text_bytes or 0, min_texts), "term"
    )
    terms = terms.filter(
        col("term_docs")
        <= col("exposed") * max(n_docs / min_texts, 1) ** (1 - threshold) + 1e-6
    )
    terms = materialize(terms.select("term", "term_docs"), "suspect-terms")

    cooccurrences = occurrences.join(terms, "term").join(entity_groups, "text_id")
    pairs = cooccurrences.groupBy("circle", "entity_docs", "term", "term_docs")
    pairs = pairs.agg(F.sum("copies").alias("shared_docs"), count("*").alias("texts"))
    information_content = log2(n_docs / col("entity_docs"))
    pmi = information_content + log2(col("shared_docs") / col("term_docs"))
    is_risky = (
        (col("texts") >= min_texts)
        & (pmi > 1e-9)
        & (pmi >= threshold * information_content - 1e-9)
    )
    risky_pairs = materialize(
        pairs.filter(is_risky).select("circle", "term"), "risky-pairs"
    )
    return (
        cooccurrences.join(risky_pairs, ["circle", "term"])
        .groupBy("text_id")
        .agg(collect_set("term").alias("terms"))
    )


def text_id(text_col: str) -> Column:
    """Return a 128-bit digest that identifies a text."""
    return unhex(md5(text_col)).alias("text_id")


def _group_cooccurring_entities(tagged: DataFrame, min_texts: int) -> DataFrame:
    """Return each ``text_id`` with its entity groups (``circle``) and their document counts (``entity_docs``).

    Entities that occur in exactly the same texts have the same statistics. Grouping them makes the thousands of
    addresses in a directory as cheap to process as a single address.
    """
    mentions = tagged.select("text_id", "copies", explode("entities").alias("entity"))
    entities = mentions.groupBy("entity").agg(
        bit_xor(xxhash64("text_id")).alias("circle"),
        F.sum("copies").alias("entity_docs"),
        count("*").alias("n"),
    )
    entities = materialize(entities.filter(col("n") >= min_texts), "entities")
    return (
        mentions.join(entities, "entity")
        .select("text_id", "circle", "entity_docs")
        .distinct()
    )


def _document_frequencies(
    texts: DataFrame, text_bytes: int, min_docs: int
) -> DataFrame:
    """Return the document frequency (``term_docs``) of each ``term`` or stem in at least ``min_docs`` documents."""
    shards = shard_count(texts.sparkSession, text_bytes / BYTES_PER_COUNT)
    exchange = Exchange({"term": np.int64, "docs": np.int32}, shards)

    def pack_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in buffer_records(
            {"term": Terms.split(batch["text"]).different()[1]}
            for batch in slice_batches(batches, "text")
        ):
            terms, doc_counts = np.unique(records["term"], return_counts=True)
            yield exchange.pack(
                terms.view(np.uint64), {"term": terms, "docs": doc_counts}
            )

    def merge_counts(counts: Records) -> pa.RecordBatch:
        order = np.argsort(counts["term"])
        starts, sizes = find_runs(counts["term"][order])
        totals = np.bincount(sizes_to_row_indices(sizes), counts["docs"][order]).astype(
            np.int64
        )
        return pa.record_batch(
            {"term": counts["term"][order[starts]], "term_docs": totals}
        ).filter(totals >= min_docs)

    return exchange.reduce(
        texts.mapInArrow(pack_partial_counts, exchange.schema),
        merge_counts,
        "term bigint, term_docs bigint",
    )


def _extract_entities(texts: pa.Array) -> pa.Array:
    names = [
        sorted({canonical_entity_name(text, span) for span in find_identifiers(text)})
        for text in texts.to_pylist()
    ]
    return pa.array(names, pa.list_(pa.string()))


def _extract_term_hashes(texts: pa.Array) -> pa.Array:
    text_indices, hashes = Terms.split(texts).different()
    return lists(
        np.bincount(text_indices, minlength=len(texts)),
        hashes[np.argsort(text_indices)],
    )
