"""Write web pages as a sharded WARC archive, and read it back.

Output files are byte-for-byte deterministic regardless of input order or partitioning: pages are
range-partitioned by URL and id using boundaries sampled by row hash, and record ids and dates are
derived from the content and settings. Each file is written under a temporary name and renamed once
complete. The manifest is committed last, and readers open only the files it lists, so task and job
retries are safe.

Tasks access the folder through PyArrow, so it can be on a shared disk, HDFS, S3 or GCS.
"""

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    lpad,
    octet_length,
    sha2,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.batches import SLICE_BYTES
from tallymill.llm.frames import join_lookup, column
from tallymill.llm.warc_records import (
    PAGE_ID_FIELD,
    ArchiveError,
    Capture,
    compress,
    read_records,
    build_response_record,
    build_revisit_record,
)
from tallymill.sources.filesystem import HadoopPath
from tallymill.workspace import materialized

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "sequence": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

# Limits on the size of the sample used to choose shard boundaries.
_MAX_SHARDS = 16_384
_SAMPLES_PER_SHARD = 32
_BOUNDARY_CHARACTERS = 512

_HEADER_BYTES = 512
_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class WarcSettings:
    """Settings for writing a WARC archive.

    ``shard_bytes`` is the target uncompressed shard size. ``file_bytes`` is the maximum compressed
    file size, which only a single oversized record can exceed. Identical payloads of at least
    ``revisit_bytes`` are deduplicated. ``date`` is the capture time of all records.
    """

    shard_bytes: int = 1 << 30
    least_shards: int = 16
    file_bytes: int = 128 << 20
    revisit_bytes: int = 100
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame,
    folder: str,
    settings: WarcSettings = WarcSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one record per page to a new archive, and return its manifest.

    Among pages with the same payload, the one with the smallest integer id becomes the response
    record and the rest become revisit records. A null payload is written as empty and a null URL as
    ``about:blank``. A page with a null id has no id field and ranks last. Rows with the same id, URL
    and payload are deduplicated. Other columns are ignored, and empty input produces an archive
    with no WARC files.
    """
    spark = pages.sparkSession
    folder = str(HadoopPath(spark, folder))
    if _is_committed(spark, folder):
        raise ArchiveError(f"{folder} already holds an archive")
    payload = coalesce(column(payload_col).cast("binary"), lit(b""))
    captures_df = pages.select(
        column(id_col).cast("bigint").alias("page_id"),
        coalesce(column(url_col), lit("")).alias("url"),
        sha2(payload, 256).alias("digest"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    with materialized(captures_df.drop("payload"), "captures") as metadata_df:
        boundaries = _sample_shard_boundaries(metadata_df, settings)
        with_originals_df = join_lookup(
            captures_df,
            _find_original_captures(metadata_df, settings),
            ["digest"],
            "left",
        )

    is_response = (
        "original_url IS NULL OR (page_id <=> original_page AND url = original_url)"
    )
    manifest_df = (
        with_originals_df.withColumn(
            "payload", expr(f"if({is_response}, payload, NULL)")
        )
        .withColumn("shard", _get_shard_id(_sort_key(), boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("shard", _sort_key())
        .mapInArrow(
            partial(_write_shards, folder, settings),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
    )
    manifest_name = f"manifest-{uuid4().hex}"
    manifest_df.write.parquet(f"{folder}/{manifest_name}")
    if not _commit_file(spark, folder).publish_text(manifest_name):
        raise ArchiveError(f"another writer committed an archive to {folder}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each committed file's name, shard, sequence number, record count, size and SHA-256."""
    if not _is_committed(spark, folder):
        raise ArchiveError(f"{folder} holds no committed archive")
    manifest_name = _commit_file(spark, folder).read_text()
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/{manifest_name}"
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Return one row per record, as stored. Tasks fail on a digest or manifest mismatch.

    A revisit record has an empty payload, and its ``original_id`` references the ``record_id`` of
    the response. If ``payloads`` is false, payloads are verified but not returned.
    """
    manifest_df = read_manifest(spark, folder)
    reader = partial(_read_files, str(HadoopPath(spark, folder)), payloads)
    files_df = manifest_df.repartition(max(1, manifest_df.count()))
    return files_df.mapInArrow(reader, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its response, and add that page id as ``refers_to``.

    ``records`` is scanned three times, so consider materializing it first.
    """
    referenced_ids = records.select("original_id").dropna().distinct()
    originals_df = records.selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes AS original_bytes",
        "payload AS original_payload",
    ).join(referenced_ids, "original_id")
    return (
        join_lookup(records, originals_df, ["original_id"], "left")
        .withColumn("payload_bytes", coalesce("original_bytes", "payload_bytes"))
        .withColumn("payload", coalesce("original_payload", "payload"))
        .select(*records.columns, "refers_to")
    )


def _commit_file(spark: SparkSession, folder: str) -> HadoopPath:
    return HadoopPath(spark, f"{folder}/MANIFEST")


def _is_committed(spark: SparkSession, folder: str) -> bool:
    return _commit_file(spark, folder).exists()


def _sort_key() -> Column:
    """Build a composite string key that sorts by URL, id and digest."""
    unsigned_id = col("page_id").bitwiseXOR(lit(-(2**63)))
    return concat_ws("\0", "url", lpad(F.hex(unsigned_id), 16, "0"), "digest")


def _sample_shard_boundaries(
    metadata_df: DataFrame, settings: WarcSettings
) -> list[str]:
    """Choose shard boundary keys from a size-weighted sample of the rows."""
    weight = col("size") + _HEADER_BYTES
    total_bytes = metadata_df.agg(F.sum(weight)).first()[0] or 1
    num_shards = min(
        max(math.ceil(total_bytes / settings.shard_bytes), settings.least_shards),
        _MAX_SHARDS,
    )
    uniform_hash = xxhash64(_sort_key()) / 2.0**64 + 0.5
    sample_df = metadata_df.where(
        uniform_hash < weight * (num_shards * _SAMPLES_PER_SHARD / total_bytes)
    )
    key_prefix = substring(_sort_key(), 1, _BOUNDARY_CHARACTERS)
    keys = sorted(key for (key,) in sample_df.select(key_prefix).distinct().collect())
    return sorted(
        {
            keys[len(keys) * shard // num_shards]
            for shard in range(1, num_shards)
            if keys
        }
    )


def _get_shard_id(sort_key: Column, boundaries: list[str]) -> Column:
    def find_shard_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    return arrow_udf(find_shard_ids, "int")(sort_key)


def _find_original_captures(
    metadata_df: DataFrame, settings: WarcSettings
) -> DataFrame:
    """Select the canonical page for each duplicated payload of at least ``revisit_bytes``."""
    first_capture = F.min(struct(isnull("page_id"), "page_id", "url"))
    return (
        metadata_df.where(col("size") >= settings.revisit_bytes)
        .groupBy("digest")
        .agg(first_capture.alias("first"), count("*").alias("pages"))
        .where("pages > 1")
        .selectExpr(
            "digest", "first.page_id AS original_page", "first.url AS original_url"
        )
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop URI to a PyArrow filesystem and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _write_shards(
    folder: str, settings: WarcSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (shard, sequence), members in groupby(
        _assign_records_to_files(rows, settings), itemgetter(0)
    ):
        entry = _write_file(folder, shard, sequence, map(itemgetter(1), members))
        yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _assign_records_to_files(
    rows: Iterable[dict], settings: WarcSettings
) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Yield ``((shard, file sequence number), compressed record)`` for each distinct row."""
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        sequence = file_size = 0
        for row, _ in groupby(shard_rows):
            capture = Capture(row["page_id"], row["url"], row["digest"])
            if row["payload"] is None:
                original = Capture(
                    row["original_page"], row["original_url"], row["digest"]
                )
                record = build_revisit_record(
                    capture, original, row["size"], settings.date
                )
            else:
                record = build_response_record(capture, row["payload"], settings.date)
            member = compress(record, settings.compression_level)
            if file_size and file_size + len(member) > settings.file_bytes:
                sequence, file_size = sequence + 1, 0
            file_size += len(member)
            yield (shard, sequence), member


def _write_file(
    folder: str, shard: int, sequence: int, members: Iterable[bytes]
) -> dict:
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    temp_path = f"{root}/.{uuid4().hex}.open"
    digest = hashlib.sha256()
    record_count = 0
    file_size = 0
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            for member in members:
                stream.write(member)
                digest.update(member)
                record_count, file_size = record_count + 1, file_size + len(member)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    # The name includes the digest, so any existing file with this name has identical content.
    name = f"part-{shard:05d}-{sequence:05d}-{digest.hexdigest()[:16]}.warc.gz"
    filesystem.move(temp_path, f"{root}/{name}")
    return dict(
        zip(
            _MANIFEST_SCHEMA.names,
            (name, shard, sequence, record_count, file_size, digest.hexdigest()),
        )
    )


def _read_files(
    folder: str, payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for row in _read_file(folder, entry, payloads):
            rows.append(row)
            buffered_bytes += _HEADER_BYTES + row["payload_bytes"]
            if buffered_bytes > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file(folder: str, entry: dict, payloads: bool) -> Iterator[dict]:
    filesystem, root = _resolve_filesystem(folder)
    record_count = file_size = 0
    path = f"{root}/{entry['file']}"
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for offset, length, fields, payload in read_records(stream):
            record_count, file_size = record_count + 1, offset + length
            yield {
                "file": entry["file"],
                "offset": offset,
                "length": length,
                "record_id": fields["WARC-Record-ID"],
                "record_type": fields["WARC-Type"],
                "page_id": (
                    int(fields[PAGE_ID_FIELD]) if PAGE_ID_FIELD in fields else None
                ),
                "url": fields["WARC-Target-URI"],
                "original_id": fields.get("WARC-Refers-To"),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                "payload_bytes": len(payload),
                "payload": payload if payloads else None,
            }
    if (record_count, file_size) != (entry["records"], entry["bytes"]):
        raise ArchiveError(f"{entry['file']} is not the file that the manifest lists")
