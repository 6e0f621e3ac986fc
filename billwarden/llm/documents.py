"""Shared helpers for the corpus operators. A document is a row with ``doc_id`` and ``text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# A word is a run of characters other than ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a deterministic key that distinguishes documents even with null or duplicate ids.

    The key is stable across retries. Rows with the same id and text share a key.
    """
    # Cast to the type the key has once stored. Otherwise a join would add an implicit cast and
    # lose its partitioning for downstream steps.
    return struct("doc_id", xxhash64(text_or_empty())).cast(KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(key, text)`` for every row."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def pack_doc_struct(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns into a ``doc`` struct to avoid name collisions with ``working_cols``."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return docs.select(*aliased_cols, struct("*").alias("doc"))


def unpack_doc_struct(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add ``extra_cols``, overwriting columns of the same name."""
    field_names = df.schema["doc"].dataType.names
    columns = {name: col("doc").getField(name) for name in field_names} | extra_cols
    return df.select(*(column.alias(name) for name, column in columns.items()))
