"""Small synthetic corpora and pure-Python reference implementations shared across tests."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "key",
    "row",
    "record",
    "part",
    "class",
    "size",
    "rank",
    "lines",
    "column_0",
    "features",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "   é😀 \x00\x1c",
    "x" * 300_000,
    "\n\n\nend\n",
)


def tokenize_text(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generate a string of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def edited(text: str, *positions: int, word: str = "edited") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with up to three partitions from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_NAMES`` as a column containing its own name, plus a map column."""
    return df.withColumns(
        {name: lit(name) for name in CLASHING_NAMES} | {"tags": expr("map('a', 1)")}
    )


def assert_clashing_columns_preserved(rows: list) -> None:
    """Assert that the columns added by ``with_clashing_columns`` are unchanged."""
    assert all(row[name] == name for row in rows for name in CLASHING_NAMES)
    assert all(row.tags == {"a": 1} for row in rows)


def weighted_jaccard(a: Counter, b: Counter) -> float:
    """Compute weighted Jaccard similarity: the sum of minimum counts divided by the sum of maximum counts."""
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection)


def brute_force_components(
    bags: Mapping[Hashable, Counter], threshold: float = 0.8
) -> dict:
    """Map each key to the minimum key in its connected component of similar bags, checking all overlapping pairs."""
    keys_by_shingle = defaultdict(list)
    for key, bag in bags.items():
        for shingle in bag:
            keys_by_shingle[shingle].append(key)
    parents = {key: key for key in bags}

    def find_root(key):
        while parents[key] != key:
            key = parents[key]
        return key

    sizes = {key: bag.total() for key, bag in bags.items()}
    for a, b in {
        pair
        for keys in set(map(tuple, keys_by_shingle.values()))
        for pair in combinations(keys, 2)
    }:
        passes_size_filter = (
            min(sizes[a], sizes[b]) / max(sizes[a], sizes[b]) >= threshold
        )
        if (
            passes_size_filter
            and find_root(a) != find_root(b)
            and weighted_jaccard(bags[a], bags[b]) >= threshold
        ):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    return {key: find_root(key) for key in bags}
