"""Apply multiple filters in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when


def label_matches(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return one row per input row and matching condition, with the condition's name prepended as ``label_col``.

    Equivalent to a union of the filtered DataFrames, but reads and parses the input only once.
    """
    labels = array(
        *(when(condition, lit(name)) for name, condition in conditions.items())
    )
    return df.select(explode(labels).alias(label_col), "*").filter(
        col(label_col).isNotNull()
    )
