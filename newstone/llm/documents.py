"""The document schema, key and result helpers shared by the operators.

A documents table has an integer ``doc_id``, a string ``text`` and any other columns. Null text is
treated as empty. Rows with the same id and text are one document, and each receives its result.
Documents are ordered by id, nulls last, with ties broken by a hash of the text.
An operator's output columns overwrite input columns of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key of two non-null longs that identifies a document and sorts in document order.
DOCUMENT_KEY = ["doc", "variant"]
_MAX_ID_SENTINEL = 2**63 - 1


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [key_expr.alias(name) for key_expr, name in zip(key_values(), DOCUMENT_KEY)]


def key_values() -> list[Column]:
    """Return the key expressions without aliases, to avoid collisions with existing columns."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID_SENTINEL)),
        F.xxhash64(text_or_empty(), doc_id.isNull()),
    ]


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the document key and ``text`` of each row."""
    return documents.select(*key_columns(), text_or_empty().alias("text"))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so those are cast to strings."""
    columns = [
        (F.col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in df.dtypes
    ]
    return F.xxhash64(
        *[
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
            for column, dtype in columns
        ]
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name longer than any in ``df``, so that it cannot collide."""
    return "work".ljust(max(map(len, df.columns)) + 1, "_")


def attach_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, which has one row per key, to the documents as a trailing struct column.

    The column gets a unique temporary name. Access it with ``result_column`` and remove it with
    ``expand_results``.
    """
    struct_name = unused_column_name(documents)
    packed_results = results.select(F.struct("*").alias(struct_name))
    join_condition = [
        key_expr == F.col(struct_name)[field]
        for key_expr, field in zip(key_values(), DOCUMENT_KEY)
    ]
    return documents.join(packed_results, join_condition, how)


def result_column(documents: DataFrame) -> Column:
    """Return the last column, which holds an operator's intermediate results."""
    return F.col(documents.columns[-1])


def expand_results(documents: DataFrame, **columns: Column) -> DataFrame:
    """Replace the trailing result column with columns derived from it."""
    return documents.withColumns(columns).drop(documents.columns[-1])
