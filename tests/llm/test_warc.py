"""Test WARC round trips with both the archive reader and a standard Zstandard decompressor."""

import io
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.sql.functions import col

from footfall.llm import queries, statements, warc
from footfall.llm.seekable import SeekableReader
from tests.llm.corpus import prose, create_dataframe, add_clashing_columns
from tests.support import NOW, assert_same_rows, connect_duckdb

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999

# Synthetic pages, including WARC header injection attempts.
PAGES = [
    *((n, f"https://example.org/{n}", prose(n, 300)) for n in range(100, 160)),
    *((n, f"https://example.org/copy/{n}", LARGE) for n in (1, 3, 2, None)),
    *((n, "https://example.org/small", SMALL) for n in (4, 5)),
    *[(6, "https://example.org/twice", LARGE + "!")] * 2,
    (0, "https://example.org/before-twice", LARGE + "!"),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "https://example.org/é a\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\0\r\n\r\n",
    ),
    (10, "https://example.org/long", prose("long", 300_000)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive") / "100% [new]")
    pages_df = add_clashing_columns(
        create_dataframe(spark, PAGES, SCHEMA), "payload", "original", "record_id"
    )
    layout = warc.ArchiveLayout(frame_bytes=5_000, frames_per_bundle=2)
    warc.write_archive(warc.plan_records(pages_df), archive_dir, NOW, layout)
    return archive_dir


def test_all_pages_round_trip_with_payloads(spark, folder):
    records_df = warc.resolve_revisits(
        warc.read_records(warc.read_index(spark, folder), folder)
    )
    revisit_targets = {1: 3, 2: 3, None: 3, 0: 6}
    escaped_urls = {9: "https://example.org/é%20a%0D%0AWARC-Type:%20revisit"}
    expected = [
        (
            page_id,
            escaped_urls.get(page_id, url or ""),
            html or "",
            "revisit" if page_id in revisit_targets else "response",
        )
        + (revisit_targets.get(page_id),)
        for page_id, url, html in PAGES
    ]
    html = col("payload").cast("string")
    assert_same_rows(
        records_df.select("page_id", "url", html, "record_type", "refers_to"), expected
    )


def test_bundle_is_standard_zstd_stream_with_trailing_seek_table(folder):
    num_records = 0
    bundles = list(Path(folder, "bundles").glob("*.warc.zst"))
    for compressed in map(Path.read_bytes, bundles):
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .read()
        )
        num_frames, flags, magic = struct.unpack("<IBI", compressed[-9:])
        frame_sizes = list(
            struct.iter_unpack("<II", compressed[-9 - 8 * num_frames : -9])
        )
        assert (flags, magic) == (0, 0x8F92EAB1) and num_frames <= 2
        assert [sum(sizes) for sizes in zip(*frame_sizes)] == [
            len(compressed) - 17 - 8 * num_frames,
            len(decompressed),
        ]
        while decompressed:
            header, _, decompressed = decompressed.partition(b"\r\n\r\n")
            content_length = int(header.rpartition(b"Content-Length: ")[2])
            assert header.startswith(b"WARC/1.1\r\n") and decompressed[
                content_length:
            ].startswith(b"\r\n\r\n")
            num_records = num_records + 1
            decompressed = decompressed[content_length + 4 :]
    assert num_records == len(PAGES) and len(bundles) > 10


def test_lookup_by_record_id_skips_other_frames(spark, tmp_path):
    records_df = warc.plan_records(
        create_dataframe(spark, PAGES[:30], SCHEMA)
    ).coalesce(1)
    warc.write_archive(
        records_df, str(tmp_path), NOW, warc.ArchiveLayout(frame_bytes=5_000)
    )
    index_df = warc.read_index(spark, str(tmp_path))
    target = index_df.filter("frame = 2 and offset > 0").first()

    # Corrupt the first frame and simulate a partial bundle left by a failed task.
    [bundle] = (tmp_path / "bundles").iterdir()
    bundle.write_bytes(bytes(200) + bundle.read_bytes()[200:])
    (tmp_path / "bundles/lost.warc.zst").write_bytes(b"half a bundle")
    target_index_df = index_df.filter(col("record_id") == target.record_id)
    [record] = warc.read_records(target_index_df, str(tmp_path)).collect()
    assert (record.page_id, record.url, record.payload.decode()) == PAGES[
        target.page_id - 100
    ]
    with pytest.raises(Exception, match="ZstdError"):
        warc.read_records(index_df, str(tmp_path)).collect()


def test_corrupt_data_raises_value_error():
    row = dict.fromkeys(["page_id", "url", "refers_to_record"])
    row |= {"record_id": "r", "size": 4, "digest": "00", "payload": b"text"}
    record = warc.format_record(row, "")
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(record.replace(b"\ntext", b"\ntest"), 0)
    with pytest.raises(ValueError, match="offset 1"):
        warc.parse_record(record, 1)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(zstandard.compress(record)))


def test_allows_empty_archive_and_rejects_overwrite(spark, tmp_path):
    empty_df = warc.plan_records(create_dataframe(spark, [], SCHEMA))
    archive_dir = str(tmp_path)
    warc.write_archive(empty_df, archive_dir, NOW)
    records_df = warc.read_records(warc.read_index(spark, archive_dir), archive_dir)
    assert warc.resolve_revisits(records_df).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        warc.write_archive(empty_df, archive_dir, NOW)


def test_query_matches_reference_sql(spark, large_dir):
    expected = (
        connect_duckdb(large_dir).execute(statements.ARCHIVED_PAGES_SQL).fetchall()
    )
    assert_same_rows(queries.archived_pages(spark, large_dir), expected)
