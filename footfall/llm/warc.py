"""Web archives (WARC 1.1) as seekable Zstandard bundles, with revisit records for duplicates.

An archive is a folder. ``bundles`` holds ``.warc.zst`` files, whose independent frames each hold
several whole records. ``index`` is a Parquet table that maps each record id to its bundle, frame
and offset within the frame. Only bundles in the index belong to the archive: Spark commits the
rows of one attempt per task, so orphaned files from a lost executor are never read.

Executors open the bundles with PyArrow, so the folder must be a file, HDFS, S3, GCS or Azure URI.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    floor,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.documents import or_empty
from footfall.llm.runtime import repartition_by_keys, prepare_workers
from footfall.llm.seekable import SeekableReader, SeekableWriter
from footfall.operators.joins import join_summary
from footfall.sources.object_store import resolve_filesystem
from footfall.storage.files import Folder, read_parquet

# Constants defined by the WARC standard.
VERSION_LINE = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_CONTENT_TYPE = "application/http;msgtype=response"
BLANK_LINE = b"\r\n\r\n"

# Number of consecutive frames of a bundle that are assigned to the same read task.
FRAMES_PER_RUN = 4

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size and compression settings. Larger frames compress better but slow single-record reads."""

    frame_bytes: int = 256 * 1024
    frames_per_bundle: int = 4_096
    level: int = 3


def plan_records(pages: DataFrame, min_revisit_bytes: int = 1_000) -> DataFrame:
    """Map each row of ``page_id``, ``url`` and ``html`` to a response or revisit record.

    The payload is the UTF-8 encoded html, or empty if null. Among duplicate payloads of at least
    ``min_revisit_bytes``, rows with the largest id become responses, and the rest become revisits
    of one of them. Null ids sort lowest. Identical rows get the same record id.
    """
    payload = or_empty("html").cast("binary")
    records = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
    ).withColumn("record_id", _record_id(to_json(struct("page_id", "url", "digest"))))
    originals = (
        records.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "record_id")).alias("original"),
            count("*").alias("rows"),
        )
        .where(col("rows") > 1)
    )
    is_revisit = col("original").isNotNull() & ~equal_null(
        "page_id", "original.page_id"
    )
    return join_summary(records, originals, ["digest"], "left").select(
        *("record_id", "page_id", "url", "size", "digest"),
        when(is_revisit, col("original.record_id")).alias("refers_to_record"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _record_id(name: Column) -> Column:
    """Build a name-based UUID (version 8), so that record ids are stable across reruns."""
    pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), pattern, r"urn:uuid:$1-$2-8$3-8$4-$5")


def write_archive(
    records: DataFrame,
    folder: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write the output of ``plan_records`` as a new archive. Each task buffers one frame at a time.

    Spaces and control characters in a URL are percent-encoded, and a null URL is left empty.
    """
    spark = records.sparkSession
    prepare_workers(spark)
    archive = Folder(spark, folder)
    bundles_uri = (archive / "bundles").make().uri
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _iter_frames(_rows(batches), date, layout.frame_bytes)
        for first_frame in frames:
            yield from _write_bundle(bundles_uri, chain([first_frame], frames), layout)

    records.mapInArrow(write, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        (archive / "index").uri
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _iter_frames(
    rows: Iterable[dict], date: str, size: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Yield each frame's content along with index entries holding its record offsets."""
    content, entries = bytearray(), []
    for row in rows:
        entries.append({name: row[name] for name in ("record_id", "page_id")})
        entries[-1]["offset"] = len(content)
        content += format_record(row, date)
        if len(content) >= size:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundle(
    folder: str, frames: Iterable[tuple[bytearray, list[dict]]], layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    """Write one bundle, named uniquely across task attempts, and yield its index rows."""
    name = f"{uuid.uuid4().hex}.warc.zst"
    filesystem, path = resolve_filesystem(f"{folder}/{name}")
    with filesystem.open_output_stream(path, compression=None) as file:
        writer = SeekableWriter(file, layout.level)
        for content, entries in frames:
            frame = {"bundle": name, "frame": writer.add_frame(content)}
            yield pa.RecordBatch.from_pylist(
                [entry | frame for entry in entries], INDEX_SCHEMA
            )
            if frame["frame"] + 1 == layout.frames_per_bundle:
                break
        writer.finish()


def _labelled_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def format_record(row: dict, date: str) -> bytes:
    """Serialize a WARC record: HTTP headers and payload for a response, headers for a revisit."""
    http_headers = ("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8")
    block = (
        "\r\n".join([*http_headers, f"Content-Length: {row['size']}"]).encode()
        + BLANK_LINE
    )
    block += row["payload"] or b""
    original_id = row["refers_to_record"]
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), row["url"] or ""
        ),
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "WARC-Profile": original_id and REVISIT_PROFILE,
        "WARC-Payload-Digest": _labelled_digest(bytes.fromhex(row["digest"])),
        "WARC-Block-Digest": _labelled_digest(hashlib.sha1(block).digest()),
        "Page-ID": row["page_id"],
        "Content-Type": HTTP_CONTENT_TYPE,
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join([VERSION_LINE, *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )


def parse_record(content: bytes, offset: int) -> dict:
    """Parse the record at ``offset``. Raises ValueError if none starts there or it is corrupt."""
    header_end = content.index(BLANK_LINE, offset)
    version, *lines = content[offset:header_end].decode().split("\r\n")
    if version != VERSION_LINE:
        raise ValueError(f"no record starts at offset {offset}")
    fields = dict(line.split(": ", 1) for line in lines)
    start = header_end + len(BLANK_LINE)
    block = content[start : start + int(fields["Content-Length"])]
    if _labelled_digest(hashlib.sha1(block).digest()) != fields["WARC-Block-Digest"]:
        raise ValueError(
            f"the record {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": (
            block.partition(BLANK_LINE)[2]
            if fields["WARC-Type"] == "response"
            else None
        ),
    }


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(
        spark, from_arrow_schema(INDEX_SCHEMA), (Folder(spark, folder) / "index").uri
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index rows, loading only the frames that contain them.

    A revisit has a null ``payload``; ``resolve_revisits`` fills it in.
    """
    prepare_workers(index.sparkSession)
    bundles_uri = (Folder(index.sparkSession, folder) / "bundles").uri

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
            filesystem, path = resolve_filesystem(f"{bundles_uri}/{name}")
            with filesystem.open_input_file(path) as file:
                reader = SeekableReader(file)
                for frame_number, entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.frame(frame_number)
                    records = [
                        parse_record(content, entry["offset"]) for entry in entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    locations = index.select("bundle", "frame", "offset")
    return (
        repartition_by_keys(locations, "bundle", floor(col("frame") / FRAMES_PER_RUN))
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read, from_arrow_schema(RECORD_SCHEMA))
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id is added as ``refers_to``.

    These columns are null if the response is not in ``records``.
    """
    is_revisit = col("refers_to_record").isNotNull()
    responses = records.where(~is_revisit)
    originals = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    ).dropDuplicates(["refers_to_record"])
    revisits = records.where(is_revisit).drop("refers_to", *columns)
    return responses.withColumn("refers_to", lit(None).cast("long")).unionByName(
        join_summary(revisits, originals, ["refers_to_record"], "left")
    )
