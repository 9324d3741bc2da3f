"""A deterministic, sharded WARC archive writer and the corresponding reader.

Records are range-partitioned by page id into shards of about equal size. Shard boundaries come from
record hashes rather than a random sample, so the same pages produce byte-identical files regardless
of input partitioning. A shard rolls over to a new file at a compressed size limit.

A task writes each file under a temporary name and then renames it to one containing its checksum,
so task retries are idempotent. The archive is committed when its manifest is renamed into place;
readers open only the files listed in the manifest.

Executors open files with PyArrow, so the location may be on any shared file system it supports.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import string
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridsentry.llm.batches import batched_udf, slices
from gridsentry.llm.warc_records import (
    REVISIT_PROFILE,
    Record,
    digest,
    encode_header,
    read_records,
    record_id,
)
from gridsentry.operators.joins import look_up
from gridsentry.sources.files import Folder, materialize_to_scratch

MANIFEST = "manifest"

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "pages": pa.int64(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)
_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 600
_READ_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveFormat:
    """Sharding and file layout settings for an archive.

    Each shard is written by one task and holds about ``shard_bytes`` of pages. Given enough pages,
    there are at least ``least_shards``. At ``most_shards``, shards grow in size instead, which caps
    the sample collected for the boundaries and the list sent to each task; shards of any size are
    streamed. A file holds at most ``file_bytes`` after compression, unless a single record is
    larger. Duplicate payloads of at least ``revisit_bytes`` become revisit records. All records
    use ``date`` as their WARC-Date.
    """

    shard_bytes: int = 256 << 20
    least_shards: int = 32
    most_shards: int = 1 << 15
    file_bytes: int = 64 << 20
    revisit_bytes: int = 0
    compression: int = 6
    date: datetime = datetime(1970, 1, 1, tzinfo=UTC)


def write_archive(
    pages_df: DataFrame, location: str, layout: ArchiveFormat = ArchiveFormat()
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) and return the manifest.

    Among pages with the same payload, the largest id becomes the response and the rest become
    revisits. A null id sorts first and is omitted from the headers. Among duplicate rows, one is
    the response. A null html is an empty payload, and payloads are never truncated. URLs are
    percent-encoded as needed, and a missing URL becomes ``about:blank``. Other columns are
    ignored, and empty input gives an empty manifest. An existing archive is never overwritten.
    """
    spark = pages_df.sparkSession
    folder = Folder(spark, location)
    if folder.exists(MANIFEST):
        raise FileExistsError(f"{location} already holds an archive")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages_df = pages_df.select(
        F.col("page_id").cast("long"), _target_uri("url").alias("url"), payload
    )
    pages_df = pages_df.withColumn("digest", F.sha1("payload"))
    index_df = materialize_to_scratch(
        pages_df.withColumn("size", F.length("payload")).drop("payload")
    )
    bounds = _shard_bounds(index_df, layout)
    uri = folder.uri()

    def assign_shards(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in sort_keys.to_pylist()], pa.int32()
        )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            entries = _write_shard(uri, shard, _page_records(rows, layout), layout)
            yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)

    # Shuffle payloads only once: instead of joining pages to their originals, union in reference
    # rows that sort immediately before each revisit page.
    manifest_df = (
        pages_df.unionByName(
            _revisit_references(index_df, layout), allowMissingColumns=True
        )
        .withColumn("place", _sort_key())
        .withColumn("shard", batched_udf(assign_shards, "int")("place"))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "place", F.isnull("original"), "url")
        .mapInArrow(write_shards, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    temp_name = _temporary_name()
    manifest_df.write.json(folder.path(temp_name))
    folder.rename(temp_name, MANIFEST)
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest: one row per ``file`` with its size, checksum, page count and id range."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{location}/{MANIFEST}"
    )


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per response or revisit record from the files listed in the manifest.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, which only response records
    contain. Files are streamed, and a corrupt or missing record fails the read.
    """
    uri = Folder(spark, location).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            rows, size = [], 0
            for row in _read_file(uri, entry["file"], entry["pages"]):
                rows.append(row)
                if (
                    size := size + len(row["payload"] or b"") + _HEADER_BYTES
                ) > _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    files_df = read_manifest(spark, location).select("file", "pages")
    files_df = files_df.repartition(max(files_df.count(), 1))
    return files_df.mapInArrow(read_files, from_arrow_schema(_RECORDS_SCHEMA))


def _target_uri(url_column: str) -> Column:
    return F.coalesce(F.nullif(url_column, F.lit("")), F.lit("about:blank"))


def _sort_key() -> Column:
    """Build a string key that sorts by ``page_id``, then ``digest``."""
    unsigned_hex = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    return F.concat(F.coalesce(unsigned_hex, F.lit("-")), "digest")


def _shard_bounds(index_df: DataFrame, layout: ArchiveFormat) -> list[str]:
    """Pick evenly spaced shard boundaries from a size-weighted, hash-based sample of sort keys."""
    weight = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = index_df.agg(F.sum(weight)).first()[0] or 1
    num_shards = max(math.ceil(total_bytes / layout.shard_bytes), layout.least_shards)
    num_shards = min(num_shards, layout.most_shards)
    bytes_per_sample = math.ceil(total_bytes / (num_shards * _SAMPLES_PER_SHARD))
    sample_df = index_df.where(
        F.pmod(F.xxhash64(_sort_key()), F.lit(bytes_per_sample)) < weight
    )
    sort_keys = sample_df.select(_sort_key()).distinct().toArrow().column(0).sort()
    bound_indices = {
        len(sort_keys) * shard // num_shards for shard in range(1, num_shards)
    } - {0}
    return [sort_keys[i].as_py() for i in sorted(bound_indices)]


def _revisit_references(index_df: DataFrame, layout: ArchiveFormat) -> DataFrame:
    """Return the ``original`` for each page id and digest that duplicates another id's payload."""
    index_df = index_df.where(F.col("size") >= layout.revisit_bytes)
    ordering = F.struct(F.isnull("page_id"), F.bitwise_not("page_id"), "url")
    originals_df = index_df.groupBy("digest").agg(
        F.min_by(F.struct("page_id", "url"), ordering).alias("original"),
        F.count("*").alias("copies"),
    )
    return (
        look_up(
            index_df.select("page_id", "digest"),
            originals_df.where("copies > 1"),
            ["digest"],
        )
        .where("page_id IS DISTINCT FROM original.page_id")
        .drop("copies")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        offset = 0
        for (chunk,) in slices(batch["payload"]):
            yield from batch.slice(offset, len(chunk)).to_pylist()
            offset += len(chunk)


def _page_records(rows: Iterable[dict], layout: ArchiveFormat) -> Iterator[Record]:
    """Yield WARC records from sorted page rows interleaved with revisit reference rows."""
    for _, group in groupby(rows, itemgetter("place")):
        original, occurrence = None, 0
        for row in group:
            if row["original"]:
                original = row["original"]
                continue
            yield _page_record(row, occurrence, original, _format_warc_date(layout))
            occurrence += 1
            if len(row["payload"]) >= layout.revisit_bytes:
                original = original or row


def _page_record(
    page: dict, occurrence: int, original: dict | None, date: str
) -> Record:
    payload = page["payload"]
    payload_digest = digest(page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page["page_id"], payload_digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], string.punctuation),
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(original["page_id"], payload_digest, 0),
            "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(payload)),
    }
    block = encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    return Record(
        {name: str(value) for name, value in fields.items() if value is not None}, block
    )


def _write_shard(
    uri: str, shard: int, records: Iterator[Record], layout: ArchiveFormat
) -> Iterator[dict]:
    """Write a shard's files sequentially, yielding a manifest entry for each."""
    file_system, folder = FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    members = (
        (_get_int_field(record, "Page-ID"), record.compressed(layout.compression))
        for record in records
    )
    page_id, member = next(members, (None, None))
    file_index = 0
    while member:
        stem = f"{shard:06d}-{file_index:05d}"
        temp_path = f"{folder}/{_temporary_name()}"
        warcinfo = _warcinfo(stem, member, layout).compressed(layout.compression)
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        num_pages = 0
        first_id = page_id
        with file_system.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while member and (not num_pages or size + len(member) <= layout.file_bytes):
                size, num_pages, last_id = (
                    size + stream.write(member),
                    num_pages + 1,
                    page_id,
                )
                checksum.update(member)
                page_id, member = next(members, (None, None))
        name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        file_system.move(temp_path, f"{folder}/{name}")
        yield dict(
            zip(
                _MANIFEST_SCHEMA.names,
                (name, size, checksum.hexdigest(), num_pages, first_id, last_id),
            )
        )
        file_index += 1


def _warcinfo(stem: str, first_member: bytes, layout: ArchiveFormat) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(stem, digest(first_member)),
        "WARC-Date": _format_warc_date(layout),
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: gridsentry\r\nformat: WARC File Format 1.1\r\n")


def _read_file(uri: str, name: str, remaining_pages: int) -> Iterator[dict]:
    file_system, folder = FileSystem.from_uri(uri)
    with file_system.open_input_stream(f"{folder}/{name}", None) as raw, gzip.open(
        raw
    ) as stream:
        for record in read_records(stream):
            if (record_type := record.fields["WARC-Type"]) in ("response", "revisit"):
                http_headers, payload = record.http_message()
                remaining_pages -= 1
                yield {
                    "page_id": _get_int_field(record, "Page-ID"),
                    "url": record.fields["WARC-Target-URI"],
                    "record_type": record_type,
                    "payload_bytes": int(http_headers["Content-Length"]),
                    "payload_digest": record.fields["WARC-Payload-Digest"].removeprefix(
                        "sha1:"
                    ),
                    "refers_to": _get_int_field(record, "Refers-To-Page-ID"),
                    "file": name,
                    "payload": payload if record_type == "response" else None,
                }
    if remaining_pages:
        raise ValueError(f"{name} does not hold as many pages as the manifest says")


def _get_int_field(record: Record, name: str) -> int | None:
    return int(record.fields[name]) if name in record.fields else None


def _format_warc_date(layout: ArchiveFormat) -> str:
    return f"{layout.date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def _temporary_name() -> str:
    return f"_draft-{uuid.uuid4().hex}"
