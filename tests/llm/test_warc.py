"""Tests for WARC round trips, deterministic output and corruption detection."""

import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from tallymill.llm.warc import (
    WarcSettings,
    read_manifest,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tallymill.llm.warc_records import ArchiveError
from tests.llm.support import NO_BROADCAST_CONF, generate_text, with_conflicting_columns
from tests.support.frames import frame, collect_sorted
from tests.support.settings import session_settings

SCHEMA = "page_id bigint, url string, html string"
SMALL_FILE_SETTINGS = WarcSettings(least_shards=3, file_bytes=8000)

# Synthetic URLs and pages; a third of the pages have identical content.
PAGES = [
    (
        n,
        f"https://example.org/{n * 7 % 50}",
        f"<p>{generate_text(n if n % 3 else 0, 60)}</p>",
    )
    for n in range(150)
]


def test_round_trips_edge_case_pages(spark, tmp_path):
    fake_header = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + "x" * 100
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nb c", fake_header),
        (-4, "http://é", fake_header),
    ]
    rows += [
        (5, "u", "x" * 99),
        (6, "u", "x" * 99),
        (7, "u", "y" * 100),
        (8, "u", "y" * 100),
    ]
    rows += [(None, "u", "y" * 100), (9, "u", generate_text(0, 300_000))]
    archive_dir = str(tmp_path / "an archive")
    write_warc(
        with_conflicting_columns(frame(spark, SCHEMA, rows + rows[4:8])), archive_dir
    )
    records_df = resolve_revisits(read_warc(spark, archive_dir))

    payloads = collect_sorted(records_df, "page_id", "payload", "payload_bytes")
    encoded = {page_id: (html or "").encode() for page_id, _, html in rows}
    assert len(payloads) == len(rows)
    assert set(payloads) == {
        (page_id, content, len(content)) for page_id, content in encoded.items()
    }
    revisits = collect_sorted(
        records_df.filter("record_type = 'revisit'"), "page_id", "refers_to", "url"
    )
    assert revisits == [(None, 7, "u"), (3, -4, "http://a/%0D%0Ab%20c"), (8, 7, "u")]


def test_files_are_sorted_rolled_by_size_and_deterministic(spark, tmp_path):
    manifest = write_warc(
        frame(spark, SCHEMA, PAGES), str(tmp_path / "one"), SMALL_FILE_SETTINGS
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        shuffled_df = frame(spark, SCHEMA, PAGES[::-1]).repartition(5)
        assert collect_sorted(
            write_warc(shuffled_df, str(tmp_path / "two"), SMALL_FILE_SETTINGS)
        ) == collect_sorted(manifest)

    entries = manifest.collect()
    assert {entry.shard for entry in entries} == {0, 1, 2} and len(entries) > 6
    for entry in entries:
        content = (tmp_path / "one" / entry.file).read_bytes()
        assert len(content) == entry.bytes <= SMALL_FILE_SETTINGS.file_bytes
        assert hashlib.sha256(content).hexdigest() == entry.sha256
        assert gzip.decompress(content).count(b"WARC/1.1\r\n") == entry.records
    assert not list(tmp_path.glob("*/.*.open"))

    stored = collect_sorted(
        read_warc(spark, str(tmp_path / "one")), "file", "offset", "url", "page_id"
    )
    assert [row[2:] for row in stored] == sorted(
        (url, page_id) for page_id, url, _ in PAGES
    )


def test_read_requires_commit_and_interrupted_write_can_be_retried(spark, tmp_path):
    pages_df = frame(spark, SCHEMA, PAGES)
    archive_dir = str(tmp_path)
    write_warc(pages_df.filter("page_id < 100"), archive_dir, SMALL_FILE_SETTINGS)
    with pytest.raises(ArchiveError, match="already holds"):
        write_warc(pages_df, archive_dir, SMALL_FILE_SETTINGS)
    (tmp_path / "MANIFEST").unlink()
    with pytest.raises(ArchiveError, match="no committed archive"):
        read_manifest(spark, archive_dir)
    write_warc(pages_df, archive_dir, SMALL_FILE_SETTINGS)
    assert collect_sorted(read_warc(spark, archive_dir), "page_id") == [
        (n,) for n in range(150)
    ]


# Simulate corruption: a truncated file, a dropped byte and an empty file.
@pytest.mark.parametrize(
    "damage", [lambda c: c[:-9], lambda c: c[:40] + c[41:], lambda c: b""]
)
def test_detects_corruption(spark, tmp_path, damage):
    entry = write_warc(frame(spark, SCHEMA, PAGES[:1]), str(tmp_path)).first()
    (tmp_path / entry.file).write_bytes(damage((tmp_path / entry.file).read_bytes()))
    with pytest.raises(PythonException, match="ArchiveError"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert write_warc(frame(spark, SCHEMA, []), str(tmp_path)).count() == 0
    assert resolve_revisits(read_warc(spark, str(tmp_path))).count() == 0
