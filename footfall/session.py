"""Spark session configuration, shared scratch space and lineage truncation."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from footfall.storage.files import Folder, read_parquet

MAX_CONCURRENT_ACTIONS = 8
MIN_INPUT_BYTES_PER_FILE = 1024**2

# Events are about 10x larger in memory than in Parquet, so this split size sorts without spilling.
SORTED_SPLIT_BYTES = 32 * 1024**2
_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"

# Static settings that cannot change after startup. DataFrame debugging is disabled because
# capturing the call site of every column expression would dominate plan construction time.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

REQUIRED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A duplicate key nested in a payload must not make the whole message unparseable.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_SHIP_PACKAGE_LOCK = threading.Lock()
_SPLIT_SIZE_LOCK = threading.Lock()
_SPLIT_OVERRIDE_COUNTS: Counter[SparkSession] = Counter()


def build_session(
    app_name: str = "footfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the required configuration and any extra ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_CONFIG | dict(settings or {})
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime configuration that results and query plans depend on."""
    for name, value in REQUIRED_CONFIG.items():
        spark.conf.set(name, value)
    if _is_local(spark):
        for name, value in _local_defaults(
            spark.sparkContext.defaultParallelism
        ).items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
    return spark


def _local_defaults(cores: int) -> dict[str, int]:
    """Return local-mode defaults. Spark's cluster-oriented defaults create hundreds of tiny tasks."""
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.files.openCostInBytes": 256 * 1024,
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Use input splits small enough to sort in memory, unless a split size is already configured.

    Safe for nested and concurrent use. The last context to exit restores Spark's default.
    """
    with _SPLIT_SIZE_LOCK:
        if (
            should_override := spark in _SPLIT_OVERRIDE_COUNTS
            or spark.conf.get(_SPLIT_SIZE_KEY, None) is None
        ):
            spark.conf.set(_SPLIT_SIZE_KEY, SORTED_SPLIT_BYTES)
            _SPLIT_OVERRIDE_COUNTS[spark] += 1
    try:
        yield
    finally:
        if should_override:
            with _SPLIT_SIZE_LOCK:
                _SPLIT_OVERRIDE_COUNTS[spark] -= 1
                if not _SPLIT_OVERRIDE_COUNTS[spark]:
                    del _SPLIT_OVERRIDE_COUNTS[spark]
                    spark.conf.unset(_SPLIT_SIZE_KEY)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="footfall-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Clean up the intermediate results of a job or batch on exit. Also usable as a decorator."""
    scope = ExitStack()
    token = _SCRATCH_SCOPE.set(scope)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        scope.close()


def _create_app_scratch_folder(spark: SparkSession) -> Folder:
    return Folder(spark, get_shared_folder(spark)).make_temporary(
        f"scratch-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a shared scratch folder that is deleted when its job or the application ends."""
    if (scope := _SCRATCH_SCOPE.get()) is None:
        return _create_app_scratch_folder(spark)
    shared_folder = Folder(spark, get_shared_folder(spark))
    return scope.enter_context(shared_folder.work_folder(f"scratch-{uuid.uuid4().hex}"))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder so that it survives executor loss."""
    if _SCRATCH_SCOPE.get() is not None:
        # Only Spark's ContextCleaner can remove a checkpoint, and the session may have it disabled.
        return snapshot(df)
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def snapshot(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in an empty ``folder``, or in a new scratch folder by default.

    Use this for large results that benefit from column pruning, and for loops, where plan size
    estimates would otherwise grow with every join.
    """
    path = ((folder or create_scratch_folder(df.sparkSession)) / "rows").uri
    _coalesce_small_output(df).write.parquet(path)
    return read_parquet(df.sparkSession, df.schema, path)


def _coalesce_small_output(df: DataFrame) -> DataFrame:
    """Reduce the partition count for small inputs when AQE partition coalescing is disabled."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        return df
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, input_bytes // MIN_INPUT_BYTES_PER_FILE
    )
    is_small = 2 * num_files < int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_files) if is_small else df


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was imported from an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    zip_name = f"{package_dir.name}-workers.zip"
    with _SHIP_PACKAGE_LOCK:
        if package_dir.is_dir() and not any(
            file.endswith(zip_name) for file in sc.listFiles
        ):
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(source.relative_to(package_dir.parent)), source.read_bytes()
                    )
            sc.addPyFile(
                _create_app_scratch_folder(spark)
                .write_file(zip_name, buffer.getvalue())
                .uri
            )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        with_job_group = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]
