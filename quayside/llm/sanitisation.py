"""PII sanitisation: mask direct identifiers and the terms from which they could be inferred."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col

from quayside.llm.arrays import sizes_to_offsets
from quayside.llm.batches import make_text_udf
from quayside.llm.corpus import unwrap_row, wrap_row
from quayside.llm.disclosure import STEM_LENGTH, Terms, disclosing_terms, text_id
from quayside.llm.identifiers import Span, find_identifiers
from quayside.scratch import materialize_and_clean_up

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def sanitise(docs: DataFrame, threshold: float = 0.95, min_texts: int = 3) -> DataFrame:
    """Mask the identifiers in each ``text``, along with any terms that would allow re-identification.

    Each entity detected by ``find_identifiers`` is replaced with a tag such as ``[EMAIL]``. In a text containing an
    entity, a term is ``generalised`` to its stem (e.g. ``Kow*``) if it discloses at least ``threshold`` of the
    entity's information content, supported by at least ``min_texts`` distinct texts. If the stem also meets that
    condition, or is the whole term, the term is ``removed``. Texts without identifiers are unchanged.

    Returns every row with the masked ``text`` and the replaced ``spans`` of the original text, sorted by start
    offset. Existing columns with the same names are overwritten. Null text stays null and has no spans. No other
    column is read, identical texts get identical results, and empty input produces empty output.
    """
    df = wrap_row(docs, text=col("text"))
    find_terms = partial(disclosing_terms, df.select("text"), threshold, min_texts)
    risky_terms_df = materialize_and_clean_up(
        docs.sparkSession, find_terms, "disclosing-terms"
    )

    @arrow_udf(f"text string, spans {_SPANS_SCHEMA}")
    def mask_udf(texts: pa.Array, terms: pa.Array) -> pa.Array:
        return pa.array(
            (_mask(text.as_py(), hashes.as_py()) for text, hashes in zip(texts, terms)),
            _RESULT_TYPE,
        )

    # Only texts that contain identifiers are shuffled for the join with their disclosing terms.
    df = df.withColumn("named", make_text_udf(_has_identifiers, "boolean")("text"))
    pii_df = (
        df.filter("named")
        .select("*", text_id("text"))
        .join(risky_terms_df, "text_id", "left")
    )
    pii_df = pii_df.select("row", mask_udf("text", "terms").alias("result")).select(
        "row", "result.*"
    )
    non_pii_df = df.filter(~col("named")).select(
        "row", "text", array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return unwrap_row(
        pii_df.union(non_pii_df), {"text": col("text"), "spans": col("spans")}
    )


def _has_identifiers(texts: pa.Array) -> pa.Array:
    return pa.array(
        [bool(find_identifiers(text)) for text in texts.to_pylist()], pa.bool_()
    )


def _mask(text: str, risky_hashes: list[int] | None) -> tuple[str, list[Span]]:
    spans = find_identifiers(text)
    if risky_hashes:
        spans = sorted(
            [*spans, *_term_spans(text, spans, risky_hashes)],
            key=lambda span: span.start,
        )
    parts, cursor = [], 0
    for kind, start, end in spans:
        if end > cursor:
            replacement = (
                f"{text[start : start + STEM_LENGTH]}*"
                if kind == "generalised"
                else f"[{kind.upper()}]"
            )
            parts += [text[cursor:start], replacement]
            cursor = end
    return "".join([*parts, text[cursor:]]), spans


def _term_spans(
    text: str, identifiers: list[Span], risky_hashes: list[int]
) -> Iterator[Span]:
    """Yield a span for each occurrence of a disclosing term that does not overlap an identifier."""
    terms = Terms.split(pa.array([text], pa.string()))
    in_identifier = np.zeros(len(text), bool)
    for span in identifiers:
        in_identifier[span.start : span.end] = True
    # Convert byte offsets to code point offsets by counting UTF-8 lead bytes, minus one for the prepended space.
    char_offsets = sizes_to_offsets(terms.words.data & 0xC0 != 0x80) - 1
    is_risky = np.isin(terms.hashes, risky_hashes)
    starts = char_offsets[terms.words.starts[is_risky]].tolist()
    ends = char_offsets[terms.words.ends[is_risky]].tolist()
    for start, end, stem_is_risky in zip(
        starts, ends, np.isin(terms.stems[is_risky], risky_hashes)
    ):
        if not in_identifier[start:end].any():
            yield Span(
                (
                    "removed"
                    if stem_is_risky or end - start <= STEM_LENGTH
                    else "generalised"
                ),
                start,
                end,
            )
