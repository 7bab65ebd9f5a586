"""Test that WARC archives round-trip pages, are deterministic, and expose only the files listed in the manifest.

All pages and URLs are synthetic.
"""

import base64
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.errors import PythonException

from legwork.llm.queries import archived_pages
from legwork.llm.warc import ArchiveSettings, read_archive, restore_pages, write_archive
from tests.llm.support import (
    create_pages_df,
    random_prose,
    read_stored_rows,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.side_by_side

SMALL_FILE_SETTINGS = ArchiveSettings(max_file_bytes=6000, shard_bytes=20_000)
PAGES = [
    (
        page_id,
        f"http://example.org/{page_id * 37 % 100:02d}",
        random_prose(page_id % 80, 100),
    )
    for page_id in range(100)
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_archive_files(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(archive_dir.iterdir())
        if path.is_file()
    }


def members(data):
    while data:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_lowest_page_id_per_payload_is_the_response_record(
    spark, small_tables, tmp_path
):
    pages = read_stored_rows(small_tables, "pages", "page_id", "url", "html")
    pages += [
        (-1, "z", pages[3][2]),
        (1000, "a", pages[3][2]),
        (1001, None, None),
        (1002, "b", ""),
    ]
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        canonical_id = first_id_by_payload.setdefault(payload, page_id)
        record = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest(payload), *record))
    assert (
        collect_sorted_rows(archived_pages(spark, write_corpus(tmp_path, pages=pages)))
        == expected
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00😀"
    pages = [(1, "ü", warc_like_html)] * 3 + [
        (None, "a", warc_like_html),
        (1, None, "x"),
        (1, "", "x"),
    ]
    pages += [(2, "c", "y" * 3_000_000)]
    pages += [(None, None, "no id")] * 2
    archive_dir = str(tmp_path / "a folder 100%ü")
    write_archive(
        create_pages_df(spark, [*pages, (3, "a b\r\nWARC-Type: x", None)]),
        archive_dir,
        SMALL_FILE_SETTINGS,
    )
    records_df = read_archive(spark, archive_dir)
    assert collect_sorted_rows(restore_pages(records_df)) == sort_rows(
        [*pages, (3, "a%20b%0D%0AWARC-Type:%20x", "")]
    )
    responses = [
        (None, None),
        (1, None),
        (1, "ü"),
        (2, "c"),
        (3, "a%20b%0D%0AWARC-Type:%20x"),
    ]
    assert (
        collect_sorted_rows(
            records_df.filter("record_type = 'response'").select("page_id", "url")
        )
        == responses
    )
    assert records_df.select("record_id").distinct().count() == len(pages) + 1


def test_duplicates_across_shards_have_one_response_and_unique_record_ids(
    spark, tmp_path
):
    pages = PAGES + [PAGES[50]] * 300
    write_archive(
        create_pages_df(spark, pages, 1), str(tmp_path / "one"), SMALL_FILE_SETTINGS
    )
    write_archive(
        create_pages_df(spark, pages[::-1], 3),
        str(tmp_path / "two"),
        SMALL_FILE_SETTINGS,
    )
    assert read_archive_files(tmp_path / "one") == read_archive_files(tmp_path / "two")
    duplicates = (
        read_archive(spark, str(tmp_path / "one")).filter("page_id = 50").collect()
    )
    assert (
        sorted(record.record_type for record in duplicates)
        == ["response"] + ["revisit"] * 300
    )
    assert len({record.record_id for record in duplicates}) == 301
    assert len({record.file_name.split("-")[1] for record in duplicates}) > 5


def test_files_are_sorted_size_limited_well_formed_and_deterministic(spark, tmp_path):
    manifest = write_archive(
        create_pages_df(spark, PAGES, 1), str(tmp_path / "one"), SMALL_FILE_SETTINGS
    ).collect()
    write_archive(
        create_pages_df(spark, PAGES[::-1], 3),
        str(tmp_path / "two"),
        SMALL_FILE_SETTINGS,
    )
    files = read_archive_files(tmp_path / "one")
    assert files == read_archive_files(tmp_path / "two")
    manifest_entries = {row.file_name: (row.n_bytes, row.sha256) for row in manifest}
    assert manifest_entries == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert len(files) > len({row.shard for row in manifest}) > 2
    assert max(map(len, files.values())) <= SMALL_FILE_SETTINGS.max_file_bytes

    urls = []
    for data in files.values():
        for index, member in enumerate(members(data)):
            header, block = re.fullmatch(
                rb"WARC/1\.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", member, re.DOTALL
            ).groups()
            fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n"))
            assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
                str(len(block)),
                f"sha1:{digest(block)}",
            )
            assert (fields["WARC-Type"] == "warcinfo") == (index == 0)
            urls += [fields["WARC-Target-URI"]] if index else []
    assert urls == sorted(url for _, url, _ in PAGES)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_pages_df(
        spark,
        [
            (page_id, "u", html)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
        ],
    )
    write_archive(pages_df, str(tmp_path), ArchiveSettings(min_revisit_bytes=3))
    references_df = read_archive(spark, str(tmp_path)).select("page_id", "refers_to")
    assert collect_sorted_rows(references_df) == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]


def test_reads_only_files_listed_in_manifest(spark, tmp_path):
    # Simulate orphaned files left by a lost executor.
    (tmp_path / "part-00000-00000-0000000000000000.warc.gz").write_bytes(
        b"of another run"
    )
    (tmp_path / ".part-00000-00000.0000.open").write_bytes(b"unfinished")
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    for pages in ([], PAGES[:3], PAGES[:3]):
        write_archive(create_pages_df(spark, pages), str(tmp_path))
        assert read_archive(spark, str(tmp_path)).count() == len(pages)
    assert len(read_archive_files(tmp_path)) == 3


def test_detects_corrupted_archive(spark, tmp_path):
    write_archive(
        create_pages_df(spark, [(1, "a", "first"), (2, "b", "second")]), str(tmp_path)
    )
    [(name, data)] = read_archive_files(tmp_path).items()
    records = list(members(data))
    # Simulate two kinds of corruption: a modified payload and a missing record.
    cases = {
        "altered": b"".join(records).replace(b"first", b"f1rst"),
        "lists 2": b"".join(records[:2]),
    }
    for message, corrupted_data in cases.items():
        (tmp_path / name).write_bytes(gzip.compress(corrupted_data))
        with pytest.raises(PythonException, match=message):
            read_archive(spark, str(tmp_path)).collect()
