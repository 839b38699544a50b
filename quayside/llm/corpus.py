"""Documents with a unique numeric key per row, used to join separately computed results back to them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from quayside.operators.ranking import add_row_numbers


@dataclass(frozen=True)
class Corpus:
    """Keyed documents. ``rows`` has a unique, non-null ``key`` and the original columns, renamed to avoid collisions."""

    rows: DataFrame
    columns: tuple[str, ...]
    extent: int

    @classmethod
    def of(
        cls, docs: DataFrame, size_func: Callable[[Column], Column] = octet_length
    ) -> "Corpus":
        """Assign keys to documents with an integer ``doc_id``, and sum ``size_func`` over ``text`` as ``extent``.

        Keys follow id order. Every row is a separate document: rows with duplicate ids are ordered by content
        hash, and rows with a null id come last. If the ids are unique and non-null, they are used as the keys.
        """
        doc_id = col("doc_id")
        n_rows, n_ids, extent = docs.agg(
            count("*"), count_distinct(doc_id), F.sum(size_func(col("text")))
        ).first()
        names = [_placeholder_name(index) for index in range(len(docs.columns))]
        df = docs.select(doc_id.cast("bigint"), "*").toDF("key", *names)
        if n_ids < n_rows:
            df = df.withColumns(
                {"missing": isnull("key"), "content": content_hash(*names)}
            )
            df = add_row_numbers(df, ["missing"], ["key", "content"], "number")
            df = df.select(
                (col("missing").cast("bigint") * n_rows + col("number")).alias("key"),
                *names,
            )
        return cls(df, tuple(docs.columns), extent or 0)

    def column(self, name: str) -> Column:
        """Look up a document column by its lowercased original name."""
        return col(
            _placeholder_name(
                [original.lower() for original in self.columns].index(name)
            )
        )

    def texts(self) -> DataFrame:
        """Return the ``key`` and ``text`` of each document, replacing null text with an empty string."""
        return self.rows.select(
            "key", coalesce(self.column("text"), lit("")).alias("text")
        )

    def restore(self, df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
        """Restore the original columns from ``df`` and add ``results``, replacing columns of the same name."""
        added = dict(results)
        restored = [
            added.pop(name.lower(), col(_placeholder_name(i))).alias(name)
            for i, name in enumerate(self.columns)
        ]
        return df.select(
            *restored, *(value.alias(name) for name, value in added.items())
        )


def _placeholder_name(index: int) -> str:
    return f"column_{index}"


def content_hash(*columns: Column | str) -> Column:
    """Hash columns of any type, including maps."""
    return xxhash64(struct(*columns).cast("string"))


def join_annotations(
    texts: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join large rows to much smaller ``annotations`` (one row per ``key``) without sorting the large side.

    Annotations grow with the corpus, so they are never broadcast and the query plan is the same at any scale.
    """
    return texts.join(annotations.hint("shuffle_hash"), "key", how)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing columns of the same name. The struct is evaluated once."""
    tmp_name = "record"
    while tmp_name in (name.lower() for name in df.columns):
        tmp_name += "_"
    df = df.withColumn(tmp_name, struct_col)
    return df.withColumns(
        {name: col(tmp_name)[name] for name in df.schema[tmp_name].dataType.names}
    ).drop(tmp_name)


def wrap_row(df: DataFrame, **inputs: Column) -> DataFrame:
    """Select ``inputs`` and nest the original columns in a ``row`` struct to avoid collisions with working columns."""
    return df.select(
        *(value.alias(name) for name, value in inputs.items()), struct("*").alias("row")
    )


def unwrap_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by ``wrap_row`` and append ``results``, replacing columns of the same name."""
    restored = [
        col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return df.select(*restored, *(value.alias(name) for name, value in results.items()))
