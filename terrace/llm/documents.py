"""Column expressions for documents and helpers for joining operator results back to them."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.workspace import hint_shuffle_hash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_COLUMN = "document"

ColumnsBuilder = Callable[[Column], Mapping[str, Column]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build an (ID, text hash) key that distinguishes documents even with duplicate or null IDs.

    The key is a struct, so joins on it are null-safe. Duplicate texts with different IDs get
    different keys, so a large group of duplicates doesn't cause skew.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("digest")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key as ``document``, and ``text`` with nulls replaced by the empty string."""
    return docs.select(
        document_key().alias(DOCUMENT_KEY_COLUMN), text_or_empty().alias("text")
    )


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used in an array lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(
    docs: DataFrame, key: Column, other: DataFrame, key_col: str
) -> DataFrame:
    """Deduplicate ``docs`` by ``key``, adding it as ``key_col`` for a join with ``other``.

    The key is cast to its exact type in ``other``. If the struct fields differed even in
    nullability, the join would insert a cast and shuffle the text a second time.
    """
    return docs.withColumn(
        key_col, key.cast(other.schema[key_col].dataType)
    ).dropDuplicates([key_col])


def with_derived_columns(
    docs: DataFrame, value: Column, build_columns: ColumnsBuilder
) -> DataFrame:
    """Add or replace the columns that ``build_columns`` derives from ``value``."""
    temp_col = unique_column_name(docs, "computed")
    return (
        docs.withColumn(temp_col, value)
        .withColumns(dict(build_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: ColumnsBuilder,
    key: Column | None = None,
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns derived by ``build_columns``.

    ``results`` must have at most one row per ``document`` key. ``build_columns`` receives that row
    as a struct, or null if there is no match. Its columns replace any with the same name.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    keyed_docs = docs.withColumn(key_col, document_key() if key is None else key)
    result_structs = results.select(
        F.col(DOCUMENT_KEY_COLUMN).alias(key_col), F.struct("*").alias(result_col)
    )
    joined = keyed_docs.join(hint_shuffle_hash(result_structs), key_col, "left")
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )
