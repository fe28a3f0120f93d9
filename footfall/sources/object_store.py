"""Executor-side listing, reading and writing of the files referenced by DataFrame rows.

Spark's built-in readers list all files in one process before reading any. They also skip names
that start with a dot or an underscore, and fail on colons. These functions use PyArrow file
systems instead, which get their credentials from the executors' environment.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BinaryType, StringType, StructType

from footfall.session import ship_package
from footfall.storage.files import Folder

FILES_PER_TASK = 256
NAMES_PER_BATCH = 10_000
BYTES_PER_BATCH = 16 * 1024**2

type Batches = Iterator[pa.RecordBatch]


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a folder URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _expand_folders(uri: str, recursive: bool, batches: Batches) -> Batches:
    """Replace each folder with its entries. Folder names are empty or end in a slash."""
    fs, base_path = resolve_filesystem(uri)

    def list_entries(name: str) -> Iterator[str]:
        if name and not name.endswith("/"):
            yield name
            return
        selector = FileSelector(
            f"{base_path}/{name}".rstrip("/"), bool(name), recursive
        )
        for entry in fs.get_file_info(selector):
            is_folder = entry.type == pa.fs.FileType.Directory
            yield entry.path[len(base_path) + 1 :] + "/" * is_folder

    names = (
        entry
        for batch in batches
        for name in batch[0].to_pylist()
        for entry in list_entries(name)
    )
    for chunk in batched(names, NAMES_PER_BATCH):
        yield pa.record_batch({"file_name": chunk})


def list_files(folder: Folder, prefix: str) -> DataFrame:
    """List files whose ``file_name``, relative to ``folder``, starts with ``prefix``.

    One task lists the prefix's parent folder. Its subfolders are then listed in parallel.
    """
    spark = folder.spark
    file_name = col("file_name")
    schema = "file_name string"
    ship_package(spark)
    return (
        spark.range(0, 1, 1, 1)
        .select(lit(prefix[: prefix.rfind("/") + 1]).alias("file_name"))
        .mapInArrow(partial(_expand_folders, folder.uri, False), schema)
        .filter(file_name.startswith(prefix))
        .repartition(spark.sparkContext.defaultParallelism, file_name)
        .mapInArrow(partial(_expand_folders, folder.uri, True), schema)
        .filter(~file_name.endswith("/"))
    )


def _read_file_batches(uri: str, batches: Batches) -> Batches:
    fs, base_path = resolve_filesystem(uri)

    def read_file(name: str) -> tuple[bytes | None, str | None]:
        try:
            with fs.open_input_stream(f"{base_path}/{name}", compression=None) as file:
                return file.read(), None
        except (OSError, pa.ArrowInvalid) as error:
            return None, str(error)

    for batch in batches:
        start, results, buffered_bytes = 0, [], 0
        for end, name in enumerate(batch["file_name"].to_pylist(), 1):
            results.append(read_file(name))
            buffered_bytes += len(results[-1][0] or b"")
            if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                contents, failures = zip(*results)
                rows = batch[start:end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                yield rows.append_column("failure", pa.array(failures, pa.string()))
                start, results, buffered_bytes = end, [], 0


def with_content(files: DataFrame, folder: Folder, estimated_count: int) -> DataFrame:
    """Add each file's ``content`` or read ``failure``. ``estimated_count`` sets the parallelism."""
    ship_package(folder.spark)
    num_tasks = max(
        folder.spark.sparkContext.defaultParallelism, estimated_count // FILES_PER_TASK
    )
    schema = (
        StructType([*files.schema])
        .add("content", BinaryType())
        .add("failure", StringType())
    )
    return files.repartition(num_tasks, "file_name").mapInArrow(
        partial(_read_file_batches, folder.uri), schema
    )


def _write(uri: str, batches: Batches) -> Batches:
    fs, base_path = resolve_filesystem(uri)
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            path = f"{base_path}/{name}"
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(path, compression=None) as file:
                file.write(content.as_buffer())
        yield batch.select(["file_name"])


def write_files(files: DataFrame, folder: Folder) -> None:
    """Write each row's ``content`` to its ``file_name``. Task retries are idempotent."""
    ship_package(folder.spark)
    written_files = files.mapInArrow(
        partial(_write, folder.make().uri), "file_name string"
    )
    written_files.write.format("noop").mode("append").save()
