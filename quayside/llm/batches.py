"""Split Arrow batches into bounded slices so that a task's working memory is independent of its input size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 12


def slice_bounds(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last element of each, is below ``budget``."""
    block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // budget
    boundaries = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def text_slices(*texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of at most ``SLICE_ROWS`` rows and about ``budget`` bytes of text. A text is never split."""
    row_bytes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in texts
    )
    return slice_bounds(row_bytes + budget // SLICE_ROWS, budget)


def slice_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch, sized by the byte length of the given columns."""
    for batch in batches:
        for row_slice in text_slices(*(batch[name] for name in columns), budget=budget):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column, treating nulls as empty strings."""

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice].fill_null("")) for row_slice in text_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and again for the output.
    return apply_to_slices.asNondeterministic()


def lists(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from flat ``values`` and the size of each list."""
    return pa.ListArray.from_arrays(
        np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), values
    )


def flatten_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each list (0 for null) and the flattened values."""
    return column.value_lengths().fill_null(0).to_numpy(), column.flatten().to_numpy(
        zero_copy_only=False
    )
