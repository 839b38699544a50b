"""Test PII detection against reference regexes, and term disclosure risk against a Python reference.

All names, addresses and numbers in these tests are synthetic.
"""

import hashlib
import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from quayside.llm.jobs import personal_data
from quayside.llm.sanitisation import sanitise
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)

FRAGMENTS = [
    *"@.+- (a😀0",
    "a@b.c",
    "@b.c",
    "1.2.",
    "0255.",
    "256",
    "0000",
    "4242 4242 ",
    "+1 23",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])),
        key=lambda span: span[1],
    )


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_identifiers_match_reference_regexes(parts):
    assert find_identifiers("".join(parts)) == reference_spans("".join(parts))


def test_long_character_runs_are_scanned_in_linear_time():
    assert (
        find_identifiers(
            "a" * 10**6 + " " + "1" * 10**6 + " +1" + "(" * 10**6 + "@ a@b.c"
        )[0].kind
        == "email"
    )


def test_sample_report_matches_reference_spans(spark, sample, sample_texts):
    rows = personal_data(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        spans = reference_spans(sample_texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(IDENTIFIER_KINDS)
        ] == formatted_spans
        assert spans or not row.spans


def test_quasi_identifiers_are_generalised_or_removed(spark):
    pii_texts = [
        f"😀 Ask Kowalczyk of Zyxton, note{n}: ann@example.org" for n in range(3)
    ]
    duplicate_texts = ["Quentin, +1 (000) 555-0100"] * 5
    clean_texts = [f"😀 Ask about the kowtow of day{n}" for n in range(30)]
    rows = {
        row.doc_id: row
        for row in sanitise(
            documents(spark, enumerate(pii_texts + duplicate_texts + clean_texts))
        ).collect()
    }
    assert rows[0].text == "😀 Ask Kow* of [REMOVED], note0: [EMAIL]"
    assert rows[0].spans == [
        ("generalised", 6, 15),
        ("removed", 19, 25),
        ("email", 34, 49),
    ]
    assert rows[3].text == "Quentin, [PHONE]"
    assert [rows[doc_id].text for doc_id in range(8, 38)] == clean_texts


def test_disclosure_matches_brute_force_pair_counts(spark, fixed_partitions):
    rng = random.Random(0)
    entities = [
        {f"10.0.0.{n}" for n in rng.sample(range(8), rng.randrange(3))}
        for _ in range(90)
    ]
    terms = [{f"t{n}" for n in rng.sample(range(10, 99), 12)} for _ in range(90)]
    texts = [
        ", ".join(sorted(doc_entities | doc_terms))
        for doc_entities, doc_terms in zip(entities, terms)
    ]
    entities, terms, texts = (rows + rows[:20] for rows in (entities, terms, texts))

    def discloses_entity(term: str, entity: str) -> bool:
        cooccurrences = [
            text
            for text, doc_entities, doc_terms in zip(texts, entities, terms)
            if entity in doc_entities and term in doc_terms
        ]
        information_content = math.log(
            len(texts) / sum(entity in doc_entities for doc_entities in entities)
        )
        pmi = information_content + math.log(
            len(cooccurrences) / sum(term in doc_terms for doc_terms in terms)
        )
        return len(set(cooccurrences)) >= 2 and pmi >= 0.4 * information_content

    expected = [
        {t for t in doc_terms if any(discloses_entity(t, e) for e in doc_entities)}
        for doc_entities, doc_terms in zip(entities, terms)
    ]
    rows = (
        sanitise(documents(spark, enumerate(texts)), threshold=0.4, min_texts=2)
        .orderBy("doc_id")
        .collect()
    )
    assert any(expected)
    assert [
        {texts[row.doc_id][start:end] for kind, start, end in row.spans if kind != "ip"}
        for row in rows
    ] == expected


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "+4242 4242 4242"),
        (1, "at 10.0.0.1"),
        (1, "at 10.0.0.1"),
    ]
    actual = sanitise(with_clashing_columns(documents(spark, rows))).collect()
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "[PHONE]"),
        (1, "at [IP]"),
        (1, "at [IP]"),
    ]
    assert_rows_equal([(row.doc_id, row.text) for row in actual], expected)
    assert_clashing_columns_preserved(actual)


def test_empty_table(spark):
    assert sanitise(documents(spark, [])).collect() == []
