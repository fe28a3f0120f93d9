"""Helpers for running Python on executors and materializing and cleaning up intermediate data."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from footfall.session import (
    releasing_scratch,
    create_scratch_folder,
    ship_package,
    snapshot,
)
from footfall.storage.files import Folder

# A Python worker needs roughly 20x the size of its current batch in memory.
BATCH_BYTES = 2 * 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    ship_package(spark)


def apply_text_udf(
    docs: DataFrame,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` (as a list of UTF-8 bytes) and ``extra_cols``."""
    prepare_workers(docs.sparkSession)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return func(columns[0].to_pylist(), *columns[1:])

    text = coalesce(col("text").cast("binary"), lit(b""))
    return arrow_udf(process_batch, return_type)(text, *extra_cols)


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to shared storage and immediately clean up its upstream shuffle files.

    Only the call that enabled shuffle cleanup disables it, so calls can run concurrently.
    """
    conf = df.sparkSession.conf
    if conf.get(_CLEANUP_SETTING) == "true":
        return snapshot(df, folder)
    conf.set(_CLEANUP_SETTING, True)
    try:
        return snapshot(df, folder)
    finally:
        conf.set(_CLEANUP_SETTING, False)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate data it wrote."""
    folder = create_scratch_folder(spark)
    with releasing_scratch():
        return materialize(build_df(), folder)


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition with an explicit count so AQE won't coalesce small, compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes (a few MB at most) so executors need no local copy.

    A bare file name is resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    if not os.path.dirname(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    return spark.sparkContext.broadcast(Path(path).read_bytes())
