"""Tests for WARC archives: round trips, file format, deterministic output and atomic commits."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from gridsentry.llm.queries import archived_pages
from gridsentry.llm.warc import ArchiveFormat, read_archive, write_archive
from gridsentry.sources.files import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_text,
    read_sample_table,
)

SMALL_FILE_FORMAT = ArchiveFormat(least_shards=3, file_bytes=6000)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def crawl(spark):
    rows = [
        (i - 40, f"http://example.org/{i}", generate_text(i % 70, 90))
        for i in range(100)
    ]
    return make_pages_df(spark, rows)


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_sample_pages_round_trip(spark, small_export):
    rows = index_by_id(archived_pages(spark, small_export))
    for page in read_sample_table(small_export, "pages"):
        payload = page["html"].encode()
        assert rows.pop(page["page_id"])[1:] == (
            len(payload),
            sha1_base32(payload),
            "response",
            None,
        )
    assert not rows


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        generate_text(0, 500_000),
    ]
    rows = [
        (page_id, "http://example.org/é \r\nX: y", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [(-(2**63), None, "one"), (None, "", "one"), (None, None, "alone")]
    rows += [(50, "u", "one")] * 2
    archive_dir = str(tmp_path / "with space")
    write_archive(
        make_pages_df(spark, rows).withColumn("digest", F.lit("mine")),
        archive_dir,
        SMALL_FILE_FORMAT,
    )
    records = read_archive(spark, archive_dir).collect()
    assert Counter(
        (r.page_id, r.payload_bytes, r.payload_digest) for r in records
    ) == Counter(
        (page_id, len((text or "").encode()), sha1_base32((text or "").encode()))
        for page_id, _, text in rows
    )
    revisits = Counter(
        (r.page_id, r.refers_to) for r in records if r.record_type == "revisit"
    )
    assert revisits == Counter([(0, 1), (3, 50), (-(2**63), 50), (None, 50), (50, 50)])
    for row in records:
        assert (
            row.payload is None
            if row.record_type == "revisit"
            else sha1_base32(row.payload) == row[4]
        )
    expected_urls = {"http://example.org/%C3%A9%20%0D%0AX:%20y", "about:blank", "u"}
    assert {row.url for row in records} == expected_urls


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
    ]
    write_archive(
        make_pages_df(spark, rows), str(tmp_path), ArchiveFormat(revisit_bytes=3)
    )
    revisits = (
        read_archive(spark, str(tmp_path)).where("record_type = 'revisit'").collect()
    )
    assert [(row.page_id, row.refers_to) for row in revisits] == [(3, 4)]


def test_files_are_sorted_size_limited_well_formed_and_deterministic(spark, tmp_path):
    manifest_df = write_archive(
        crawl(spark).coalesce(1), str(tmp_path / "a"), SMALL_FILE_FORMAT
    )
    write_archive(crawl(spark).repartition(5), str(tmp_path / "b"), SMALL_FILE_FORMAT)
    files = read_warc_files(tmp_path / "a")
    entries = sorted(manifest_df.collect())
    assert files == read_warc_files(tmp_path / "b")
    assert len(files) > len({name[:6] for name in files}) == 3
    assert [entry[:3] for entry in entries] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert max(map(len, files.values())) <= SMALL_FILE_FORMAT.file_bytes

    text = b"".join(map(gzip.decompress, files.values())).decode()
    assert list(map(int, re.findall(r"\nPage-ID: (\S+)", text))) == list(range(-40, 60))
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    assert len(record_ids) == len(set(record_ids)) == 100 + len(files)
    assert len(set(re.findall(r"WARC-Refers-To: (\S+)", text)) & set(record_ids)) == 30
    for match in re.finditer(
        r"Block-Digest: sha1:(\S+)\r\nContent-Length: (\d+)\r\n\r\n", text
    ):
        block = text[match.end() :][: int(match[2])]
        rest = text[match.end() + int(match[2]) :]
        assert sha1_base32(block.encode()) == match[1] and rest.startswith("\r\n\r\n")


def test_max_shard_count_overrides_target_shard_size(spark, tmp_path):
    archive_format = ArchiveFormat(shard_bytes=100, most_shards=4)
    manifest_df = write_archive(crawl(spark), str(tmp_path), archive_format)
    assert len({name[:6] for name in read_warc_files(tmp_path)}) == 4
    assert manifest_df.agg(F.sum("pages")).first()[0] == 100


def test_archive_is_committed_only_when_manifest_exists(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "rename", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write_archive(crawl(spark).limit(30), str(tmp_path), SMALL_FILE_FORMAT)
    assert read_warc_files(tmp_path) and not (tmp_path / "manifest").exists()
    write_archive(crawl(spark), str(tmp_path), SMALL_FILE_FORMAT)
    assert read_archive(spark, str(tmp_path)).count() == 100
    with pytest.raises(FileExistsError):
        write_archive(crawl(spark), str(tmp_path))


def test_reading_corrupted_archive_raises(spark, tmp_path):
    write_archive(make_pages_df(spark, [(1, "u", "payload")]), str(tmp_path))
    ((name, data),) = read_warc_files(tmp_path).items()
    # The misspelling deliberately corrupts the payload.
    corrupted_data = gzip.decompress(data).replace(b"payload", b"poyload")
    (tmp_path / name).write_bytes(gzip.compress(corrupted_data))
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert write_archive(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []
