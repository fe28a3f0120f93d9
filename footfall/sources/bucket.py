"""CSV source: ingest objects uploaded to a bucket.

Producers roll their files at a few thousand records, and each file is loaded all-or-nothing. Each
file is therefore read as one row, validated and indexed within that row, and then exploded into
records. This avoids a shuffle and keeps row numbers deterministic across retries.

Spark's CSV reader is not suitable here: it applies one column order to all files regardless of
their headers, and it rewrites line breaks inside quoted fields.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    bool_and,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    get,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
)

from footfall import schemas
from footfall.functions.measures import row_count
from footfall.functions.text import if_empty, is_uuid, deterministic_uuid, or_empty
from footfall.functions.times import parse_client_time
from footfall.operators.reshape import explode_positions
from footfall.sources import object_store
from footfall.sources.landing import as_raw_events
from footfall.sources.topic import UNLIMITED_FILE_AGE
from footfall.storage.files import Folder

# The bucket that producers upload to.
EVENT_BUCKET = "event-drop"

# Only keys with this prefix and suffix are loaded. The prefix can be overridden.
KEY_PREFIX = "events_contract_v1_"
KEY_SUFFIX = ".csv"

# A larger backlog in a watched folder is split into multiple micro-batches.
OBJECTS_PER_BATCH = 50_000

# File systems limit name length, so longer encoded keys are split into nested folders.
_MAX_NAME_LENGTH = 200

COLUMNS = schemas.CSV_RECORD.fieldNames()

# The ``problem`` value for an empty object.
EMPTY = "empty"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"\G(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r\n|\n|\r|\z)"
_DELIMITED_FIELD_PATTERN = rf"\G,({_FIELD_PATTERN})"


@dataclass(frozen=True)
class Bucket:
    """A folder of objects and the key prefix to load from it.

    An object's key is its relative path. If ``encoded`` is set, the path is the hex-encoded key,
    which is safe for any key on any file system. An optional ``inventory`` provides each object's
    ``object_key``, ``bucket_name`` and ``etag``, which avoids listing the folder.
    """

    location: str
    name: str = EVENT_BUCKET
    prefix: str = KEY_PREFIX
    inventory: DataFrame | None = None
    encoded: bool = False

    def file_name(self, key: Column) -> Column:
        hex_path = regexp_replace(F.hex(key), f"(.{{{_MAX_NAME_LENGTH}}})(?=.)", "$1/")
        return concat(hex_path, lit(KEY_SUFFIX)) if self.encoded else key

    def key(self, file_name: Column) -> Column:
        hex_key = replace(substring_index(file_name, ".", 1), lit("/"))
        return unhex(hex_key).cast("string") if self.encoded else file_name


def is_eligible(key: Column, prefix: str = KEY_PREFIX) -> Column:
    return key.startswith(prefix) & key.endswith(KEY_SUFFIX)


def _select_eligible_files(files: DataFrame, bucket: Bucket) -> DataFrame:
    key_columns = {
        "object_key": bucket.key(col("file_name")),
        "bucket_name": lit(bucket.name),
    }
    return files.withColumns(key_columns).filter(
        is_eligible(col("object_key"), bucket.prefix)
    )


def _as_objects(files: DataFrame) -> DataFrame:
    """Convert files to object rows. With no etag column, use the content's MD5 as object stores do."""
    etag = or_empty("etag") if "etag" in files.columns else md5("content")
    objects = files.withColumns(
        {"etag": etag, "csv_text": col("content").cast("string")}
    )
    return objects.drop("file_name", "content")


def list_objects(spark: SparkSession, bucket: Bucket) -> DataFrame:
    """List eligible objects with their ``file_name``, without opening them."""
    if bucket.inventory is None:
        prefix = "" if bucket.encoded else bucket.prefix
        return _select_eligible_files(
            object_store.list_files(Folder(spark, bucket.location), prefix), bucket
        )
    key = col("object_key")
    listing = bucket.inventory.filter(is_eligible(key, bucket.prefix))
    return listing.select(
        key, "bucket_name", "etag", bucket.file_name(key).alias("file_name")
    )


def read_objects(listing: DataFrame, bucket: Bucket, estimated_count: int) -> DataFrame:
    """Read each listed object into ``csv_text``, recording read errors in ``failure``."""
    folder = Folder(listing.sparkSession, bucket.location)
    return _as_objects(object_store.with_content(listing, folder, estimated_count))


def read_object_stream(
    spark: SparkSession, bucket: Bucket, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the eligible files that arrive in the bucket's folder.

    Spark treats names starting with a dot or an underscore as in-progress files, and cannot
    open names containing a colon. Such keys require an encoded folder or a batch load.
    """
    folder = Folder(spark, bucket.location)
    files = (
        spark.readStream.format("binaryFile")
        .schema(schemas.OBJECT_FILES)
        .options(
            recursiveFileLookup=True,
            pathGlobFilter=f"*{KEY_SUFFIX}",
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        .option("maxFilesPerTrigger", max_files_per_batch or OBJECTS_PER_BATCH)
        .load(folder.uri)
    )
    file_name = substr("path", lit(len(folder.uri) + 2)).alias("file_name")
    return _as_objects(
        _select_eligible_files(files.select(file_name, "content"), bucket)
    )


def restore_objects(
    archive: DataFrame, folder: Folder, prefix: str = KEY_PREFIX
) -> Bucket:
    """Write the eligible objects in ``archive`` (one row per object) to an encoded folder.

    Spark's file stream source skips zero-byte files, so an empty object is written as just a
    byte order mark, which is also parsed as empty.
    """
    bucket = Bucket(folder.uri, prefix=prefix, inventory=archive, encoded=True)
    key = col("object_key")
    content = if_empty(col("csv_text"), _BYTE_ORDER_MARK).cast("binary")
    files = archive.filter(is_eligible(key, prefix)).select(
        bucket.file_name(key), content
    )
    object_store.write_files(files.toDF("file_name", "content"), folder)
    return bucket


def classify_objects(objects: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify each listed object as ``new``, ``loaded`` or ``ignored``.

    Objects are matched on bucket and key. A changed etag is reported but does not make one new.
    """
    join_keys = ["bucket_name", "object_key"]
    loaded_versions = (
        manifest.filter(col("source") == "csv")
        .groupBy(*join_keys, or_empty("etag").alias("loaded_etag"))
        .agg(row_count("entries"), F.max("ingested_at").alias("ingested_at"))
    )
    manifest_stats = (
        objects.join(loaded_versions, join_keys, "left")
        .groupBy(*join_keys)
        .agg(
            coalesce(F.sum("entries"), lit(0)).alias("manifest_rows"),
            F.max("ingested_at").alias("last_ingested_at"),
            bool_and(col("loaded_etag") != or_empty("etag")).alias("etag_changed"),
        )
    )
    status = (
        when(~is_eligible(col("object_key")), "ignored")
        .when(col("manifest_rows") > 0, "loaded")
        .otherwise("new")
    )
    return manifest_stats.select(
        "object_key",
        status.alias("status"),
        "manifest_rows",
        "last_ingested_at",
        coalesce("etag_changed", lit(False)).alias("etag_changed"),
    )


def filter_new_objects(objects: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the objects that are not in the manifest."""
    loaded_objects = manifest.filter(col("source") == "csv")
    return objects.join(loaded_objects, ["bucket_name", "object_key"], "left_anti")


def _split_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_DELIMITED_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'(?s)^"(.*)"', "$1")
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def validate_objects(objects: DataFrame) -> DataFrame:
    """Parse each file into ``header`` and ``records``, and set ``problem`` (null if valid)."""
    read_error = col("failure") if "failure" in objects.columns else lit(None)
    text = regexp_replace(or_empty("csv_text"), f"^{_BYTE_ORDER_MARK}", "")
    lines, header = col("lines"), col("header")
    missing_columns = array_except(lit(COLUMNS), header)
    missing_columns_error = concat(
        lit("missing columns: "), array_join(missing_columns, ", ")
    )
    has_ragged_rows = exists("records", lambda record: size(record) != size(header))
    validation_error = (
        when(read_error.isNotNull(), concat(lit("unreadable: "), read_error))
        .when(header.isNull(), EMPTY)
        .when(size(missing_columns) > 0, missing_columns_error)
        .when(has_ragged_rows, "a record is not as wide as the header")
    )
    return (
        objects.withColumn(
            "lines",
            transform(
                regexp_extract_all(text, lit(_RECORD_PATTERN)), _split_raw_fields
            ),
        )
        .withColumns(
            {
                "header": transform(get(lines, 0), _unquote),
                "records": F.slice(lines, 2, size(lines)),
            }
        )
        .withColumn("problem", validation_error)
        .drop("lines", "csv_text", "failure")
    )


def explode_records(validated_objects: DataFrame) -> DataFrame:
    """Explode valid files into records with the 15 CSV columns, numbered from 0 per file."""
    positions = transform(
        lit(COLUMNS), lambda name: array_position("header", name).cast("int")
    )
    records = explode_positions(
        validated_objects.withColumn("places", positions),
        when(col("problem").isNull(), col("records")),
        "record",
        "object_key",
        "bucket_name",
        "places",
    )
    fields = transform(
        "places", lambda position: _unquote(element_at("record", position))
    )
    parsed_records = records.withColumn("fields", fields).select(
        "bucket_name",
        col("object_key").alias("source_object"),
        col("pos").cast("bigint").alias("source_row_number"),
        *[col("fields")[i].alias(name) for i, name in enumerate(COLUMNS)],
    )
    return parsed_records.withColumn(
        "payload_json", if_empty(col("payload_json"), "{}")
    )


def records_to_events(records: DataFrame, now: datetime, run_id: str) -> DataFrame:
    """Convert CSV records to raw events. Unparseable timestamps fall back to ``now``."""
    passthrough_columns = (
        "user_id",
        "session_id",
        "event_type",
        "referrer",
        "user_agent",
        "ip",
    )
    fallback_id = deterministic_uuid(
        lit("csv"), "bucket_name", "source_object", "source_row_number"
    )
    return as_raw_events(
        records,
        "csv",
        event_id=when(is_uuid(col("event_id")), lower("event_id")).otherwise(
            fallback_id
        ),
        event_time=coalesce(parse_client_time(col("created_at")), lit(now)),
        received_time=coalesce(parse_client_time(col("received_at")), lit(now)),
        device_id=col("device_type"),
        page_url=col("url"),
        props_json=col("payload_json"),
        raw_payload=to_json(struct(*COLUMNS)),
        ingest_run_id=lit(run_id),
        **{
            name: col(name)
            for name in (*passthrough_columns, "source_object", "source_row_number")
        },
    )
