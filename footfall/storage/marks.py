"""Bitmaps that identify rows in a table scan by file path and row index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
)

from footfall.operators.joins import single_bit
from footfall.session import snapshot

MARKED = "marked"

# Each block covers 4,096 rows at one bit per row. This limit caps the broadcast at about 100 MB.
MAX_BROADCAST_BLOCKS = 75_000
_WORD_SHIFT, _BLOCK_SHIFT = 6, 12


def with_row_position(scan_df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` to a Parquet scan, using placeholders if it has no input files."""
    if not scan_df.inputFiles():
        return scan_df.withColumns({"_file": lit(""), "_row": lit(0).cast("long")})
    return scan_df.selectExpr(
        "*", "_metadata.file_path _file", "_metadata.row_index _row"
    )


class RowBitmap:
    """Bitmap of row positions from ``with_row_position``, plus the ``partitions`` containing them.

    Uses about one bit per stored row, regardless of the number of selected rows or their key
    length. The bitmap is valid only until the files are rewritten.
    """

    def __init__(self, selected_df: DataFrame, partition: Column):
        block = shiftright("_row", _BLOCK_SHIFT).alias("_block")
        word = shiftright("_row", _WORD_SHIFT).alias("word")
        blocks = snapshot(
            selected_df.groupBy(partition.alias("partition"), "_file", block, word)
            .agg(bit_or(single_bit(col("_row"))).alias("bits"))
            .groupBy("partition", "_file", "_block")
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("_words"))
        )
        block_counts = dict(blocks.groupBy("partition").count().collect())
        self.partitions: list[str] = sorted(block_counts)
        self.is_broadcast = sum(block_counts.values()) <= MAX_BROADCAST_BLOCKS
        self._blocks = blocks.drop("partition")

    def on(self, scan_df: DataFrame) -> DataFrame:
        """Add a boolean ``marked`` column to a table scan, true for rows in the bitmap."""
        blocks = broadcast(self._blocks) if self.is_broadcast else self._blocks
        bits = coalesce(
            try_element_at("_words", shiftright("_row", _WORD_SHIFT)), lit(0)
        )
        is_marked = bits.bitwiseAND(single_bit(col("_row"))) != 0
        return (
            with_row_position(scan_df)
            .withColumn("_block", shiftright("_row", _BLOCK_SHIFT))
            .join(blocks, ["_file", "_block"], "left")
            .select(*scan_df.columns, is_marked.alias(MARKED))
        )

    def split(self, scan_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a table scan into marked and unmarked rows."""
        rows = self.on(scan_df)
        return rows.filter(col(MARKED)).drop(MARKED), rows.filter(~col(MARKED)).drop(
            MARKED
        )
