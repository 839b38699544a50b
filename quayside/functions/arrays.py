"""Column expressions for arrays and maps."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    lit,
    map_entries,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    trim,
    unhex,
    when,
)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal that is typed as ``array<string>`` even when empty."""
    return lit(list(values)).cast("array<string>")


def distinct_items(
    items: Column, normalize: Callable[[Column], Column] = trim
) -> Column:
    """Apply ``normalize`` to each item of a string array, drop null and empty items, and deduplicate."""
    return array_distinct(
        F.filter(
            transform(items, lambda item: normalize(item)), lambda item: item != ""
        )
    )


def split_list(text: Column) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty items."""
    return distinct_items(split(text, ","))


def chunks(items: Column, chunk_size: int) -> Column:
    """Split an array into consecutive chunks of at most ``chunk_size`` items. Return null if it is null or empty."""
    start_indices = when(
        array_size(items) > 0, sequence(lit(1), array_size(items), lit(chunk_size))
    )
    return transform(start_indices, lambda start: F.slice(items, start, chunk_size))


def sorted_entries(mapping: Column) -> Column:
    """Return a map's entries as ``(key, value)`` structs sorted by key, since maps are unordered."""
    return sort_array(map_entries(mapping))


def digest(*columns: Column | str) -> Column:
    """Hash the columns into a 32-byte SHA-256 digest to avoid shuffling long values.

    The hash distinguishes nulls from empty values and is sensitive to column boundaries.
    """
    return unhex(sha2(to_json(struct(*columns)), 256))
