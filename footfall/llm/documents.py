"""Column expressions for documents, and helpers to preserve input columns across joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"

_PACKED_PREFIX = "own:"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def windows(items: Column, width: int, count: Column) -> list[Column]:
    """Return ``width`` slices of ``items`` that zip into its first ``count`` sliding windows."""
    return [F.slice(items, offset + 1, count) for offset in range(width)]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]


def document_key() -> Column:
    """Build a non-null composite key that distinguishes documents with null or duplicate IDs."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def pack_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Prefix the input columns to avoid name collisions, and add ``columns``."""
    prefixed = (_quoted_col(name).alias(_PACKED_PREFIX + name) for name in docs.columns)
    return docs.select(
        *prefixed, *(value.alias(name) for name, value in columns.items())
    )


def own(name: str) -> Column:
    """Reference a packed input column by its original name."""
    return _quoted_col(_PACKED_PREFIX + name)


def unpack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Select the packed columns under their original names, adding or replacing ``columns``."""
    df = df.withColumns(
        {_PACKED_PREFIX + name: value for name, value in columns.items()}
    )
    names = [
        name.removeprefix(_PACKED_PREFIX)
        for name in df.columns
        if name.startswith(_PACKED_PREFIX)
    ]
    return df.select(*(own(name).alias(name) for name in names))


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled IDs by hash, returning ``doc_id``, ``label`` and ``text``.

    Also adds ``lot``, a text hash for splitting and ordering the sample. Null IDs, labels other
    than 0 and 1, and IDs with conflicting labels are dropped. IDs with multiple texts are
    deduplicated to one row.
    """
    label = col("label")
    sampled_labels = (
        labels.select("doc_id", col(label_col).try_cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(label == col("highest"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    texts = docs.select("doc_id", or_empty("text").alias("text"))
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("lot", xxhash64("text"))
    )
