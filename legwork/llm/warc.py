"""Write pages to sharded, compressed WARC files and read them back.

Output is byte-for-byte deterministic regardless of input partitioning. Records are range-sorted
by url, each is a separate gzip member, and a shard rolls over to a new file by compressed size.
A task writes to a hidden temporary file and renames it to a name that includes its checksum, so
retried or speculative tasks are idempotent. The archive becomes visible once its manifest is
committed, and readers only open files listed in the manifest.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.folders import HadoopDirectory
from legwork.llm.blocks import (
    BLOCK_BYTES,
    MEGABYTE,
    rows_to_columns,
    map_partitions,
    iter_rows,
)
from legwork.llm.corpus import text_or_empty
from legwork.llm.shards import sort_into_shards
from legwork.llm.warc_records import (
    CorruptArchiveError,
    PageKey,
    Record,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from legwork.operators.joins import broadcast_if_small, skew_join
from legwork.scratch import materialize
from legwork.sources.versions import VersionedFolder

MANIFEST_SCHEMA = (
    "file_name string, shard int, n_records long, n_bytes long, sha256 string"
)
RECORD_SCHEMA = (
    "file_name string, page_id long, url string, record_type string, record_id string, payload_bytes long, "
    "payload_digest string, refers_to long, refers_to_record string, payload binary"
)
_SORT_COLUMNS = ("url", "page_id", "content")
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_HEADER_BYTES = 512
_NARROW_ROW_BYTES = 32


@dataclass(frozen=True)
class ArchiveSettings:
    """Writer options. Only single-record files can exceed ``max_file_bytes``. Pages lack timestamps, so all use ``date``."""

    max_file_bytes: int = 64 * MEGABYTE
    shard_bytes: int = 48 * MEGABYTE
    min_revisit_bytes: int = 0
    compression_level: int = 3
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, archive_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write a record per (page_id, url, html) to ``archive_dir`` and return one ``MANIFEST_SCHEMA`` row per file.

    The payload is the html in UTF-8, or empty for null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated into one response plus revisit records. The response is the row with the smallest page_id
    (nulls last), then the smallest url, then the first of any duplicate rows. Whitespace and control characters
    in urls are percent-encoded. Other columns are ignored, and empty input produces an archive with no files.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html").cast("binary")
    # Deduplicate on SHA-256, because the SHA-1 used for WARC digests is vulnerable to collisions.
    content_hash = F.unhex(F.sha2(payload, 256))
    rows = pages.select(
        F.col("url").cast("string"),
        F.col("page_id").cast("long"),
        content_hash,
        payload,
    )
    rows = rows.toDF(*_SORT_COLUMNS, "payload")
    sizes = materialize(
        rows.select(*_SORT_COLUMNS, F.length("payload").alias("n_bytes"))
    )

    with_canonical = skew_join(
        rows,
        _find_canonical_pages(
            sizes.filter(F.col("n_bytes") >= settings.min_revisit_bytes)
        ),
        "content",
        "left",
    )
    shards = sort_into_shards(
        with_canonical.select(*_SORT_COLUMNS, "payload", "original"),
        sizes,
        _SORT_COLUMNS,
        settings.shard_bytes,
    )
    uri = HadoopDirectory(spark, archive_dir).uri()
    manifest = map_partitions(
        shards,
        lambda blocks: [rows_to_columns(_write_shard(blocks, uri, settings))],
        MANIFEST_SCHEMA,
    )
    _get_manifest_folder(spark, archive_dir).commit(manifest.write.json)
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the latest manifest committed to ``archive_dir``."""
    versions = _get_manifest_folder(spark, archive_dir).versions()
    if not versions:
        raise FileNotFoundError(f"no archive has been committed to {archive_dir}")
    return spark.read.schema(MANIFEST_SCHEMA).json(versions[-1].path)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one ``RECORD_SCHEMA`` row per response or revisit. Files are streamed; a corrupt file fails the job."""
    manifest = read_manifest(spark, archive_dir)
    uri = HadoopDirectory(spark, archive_dir).uri()
    files = manifest.select("file_name", "n_records").repartition(
        max(manifest.count(), 1)
    )
    return map_partitions(files, lambda blocks: _read_files(blocks, uri), RECORD_SCHEMA)


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild (page_id, url, html) from ``read_archive`` rows, resolving each revisit to the payload it refers to."""
    responses = records.filter(F.col("record_type") == "response")
    revisits = records.filter(F.col("record_type") == "revisit").drop("payload")
    payloads = responses.select(F.col("record_id").alias("refers_to_record"), "payload")
    restored = responses.unionByName(skew_join(revisits, payloads, "refers_to_record"))
    return restored.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _get_manifest_folder(spark: SparkSession, archive_dir: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{archive_dir}/manifest")


def _find_canonical_pages(sizes: DataFrame) -> DataFrame:
    """Return (content, original), mapping the hash of each duplicated payload to its canonical page."""
    first = F.min(
        F.struct(F.col("page_id").isNull().alias("has_no_id"), "page_id", "url")
    )
    groups = sizes.groupBy("content").agg(
        first.alias("original"), F.count("*").alias("n_rows")
    )
    canonical = materialize(groups.filter(F.col("n_rows") > 1).drop("n_rows"))
    # URLs can be arbitrarily long, so estimate the size in bytes and convert it to an equivalent number of narrow rows.
    row_bytes = 2 * _NARROW_ROW_BYTES + F.coalesce(
        F.octet_length("original.url"), F.lit(0)
    )
    return broadcast_if_small(
        canonical,
        (canonical.agg(F.sum(row_bytes)).first()[0] or 0) // _NARROW_ROW_BYTES,
    )


def _write_shard(
    blocks: Iterator[pa.RecordBatch], uri: str, settings: ArchiveSettings
) -> Iterator[tuple]:
    writer, n_files = None, 0
    for shard, record in _serialize_records(blocks, settings.date):
        member = _gzip(record, settings.compression_level)
        if writer is None or writer.n_bytes + len(member) > settings.max_file_bytes:
            if writer is not None:
                yield writer.commit()
            writer = _WarcFileWriter(uri, shard, n_files, settings)
            n_files = n_files + 1
        writer.add_record(member)
    if writer is not None:
        yield writer.commit()


def _serialize_records(
    blocks: Iterator[pa.RecordBatch], date: str
) -> Iterator[tuple[int, bytes]]:
    """Yield (shard, serialized record) for each sorted row. Duplicates are adjacent, so they can be numbered here."""
    previous_key, duplicate_idx = None, 0
    for block in blocks:
        for (
            url,
            page_id,
            content_hash,
            payload,
            canonical_row,
            shard,
            n_prior_duplicates,
        ) in iter_rows(block):
            page = PageKey(page_id, url)
            duplicate_idx = (
                duplicate_idx + 1
                if (page, content_hash) == previous_key
                else n_prior_duplicates
            )
            previous_key = page, content_hash
            canonical = canonical_row and PageKey(
                canonical_row["page_id"], canonical_row["url"]
            )
            is_canonical = canonical == page and duplicate_idx == 0
            yield shard, build_page_record(
                page, duplicate_idx, payload, None if is_canonical else canonical, date
            )


class _WarcFileWriter:
    """Writes one WARC file, using a unique hidden temporary path until it is committed."""

    def __init__(self, uri: str, shard: int, number: int, settings: ArchiveSettings):
        self._files, self._folder = _resolve_filesystem(uri)
        self._shard = shard
        self._stem = f"part-{shard:05d}-{number:05d}"
        self._hidden = f"{self._folder}/.{self._stem}.{uuid.uuid4().hex}.open"
        self._files.create_dir(self._folder)
        self._stream = self._files.open_output_stream(
            self._hidden, compression=None, buffer_size=MEGABYTE
        )
        self._checksum = hashlib.sha256()
        self.n_bytes = self._n_records = 0
        self._write(
            _gzip(
                build_warcinfo_record(self._stem, settings.date),
                settings.compression_level,
            )
        )

    def add_record(self, member: bytes) -> None:
        self._write(member)
        self._n_records += 1

    def commit(self) -> tuple:
        """Close the file, move it to its final path and return its manifest row."""
        self._stream.close()
        sha256 = self._checksum.hexdigest()
        file_name = f"{self._stem}-{sha256[:16]}.warc.gz"
        try:
            self._files.move(self._hidden, f"{self._folder}/{file_name}")
        except OSError:
            # An HDFS rename fails if the target exists. A file with this name is identical output of an earlier attempt.
            if not self._files.get_file_info(f"{self._folder}/{file_name}").is_file:
                raise
            self._files.delete_file(self._hidden)
        return file_name, self._shard, self._n_records, self.n_bytes, sha256

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._checksum.update(member)
        self.n_bytes += len(member)


def _read_files(blocks: Iterator[pa.RecordBatch], uri: str) -> Iterator[list]:
    rows, n_bytes = [], 0
    for block in blocks:
        for file_name, n_records in iter_rows(block):
            for record in _read_file(uri, file_name, n_records):
                rows.append((file_name, *record))
                n_bytes += (
                    _HEADER_BYTES + len(record.url or "") + len(record.payload or b"")
                )
                if n_bytes >= BLOCK_BYTES:
                    yield rows_to_columns(rows)
                    rows, n_bytes = [], 0
    yield rows_to_columns(rows)


def _read_file(uri: str, file_name: str, n_expected: int) -> Iterator[Record]:
    fs, archive_dir = _resolve_filesystem(uri)
    n_read = 0
    with io.BufferedReader(
        fs.open_input_stream(f"{archive_dir}/{file_name}", compression="gzip"), MEGABYTE
    ) as stream:
        for n_read, record in enumerate(read_records(stream), start=1):
            yield record
    if n_read != n_expected:
        raise CorruptArchiveError(
            f"{file_name} holds {n_read} records, but the manifest lists {n_expected}"
        )


def _gzip(data: bytes, level: int) -> bytes:
    """Compress ``data`` into a single gzip member with no timestamp in its header."""
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    return compressor.compress(data) + compressor.flush()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), unquote(urlparse(uri).path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
