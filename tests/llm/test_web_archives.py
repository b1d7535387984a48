"""Tests for ZIP directory parsing against ``zipfile``, and lossless web archive round trips.

All pages are synthetic, and some packages are deliberately corrupted.
"""

import gzip
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from axlehouse.llm.queries import archived_pages
from axlehouse.llm.statements import ARCHIVED_PAGES_SQL
from axlehouse.llm.warc_records import parse_record
from axlehouse.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from axlehouse.llm.zip_directory import list_members, read_member_blocks
from tests.llm.support import to_multiset, pages, generate_text, run_sql
from tests.support import assert_rows, to_sorted_tuples

LONG_TEXT = generate_text(1, 600_000)
ROWS = [
    (
        5,
        "https://www.example.com/a b\r\nWARC-Type: forged",
        "<p>é\r\n\r\nWARC/1.1\r\n\r\n",
    ),
    (3, "https://example.com/é", "same"),
    (3, "https://example.com/é", "same"),
    (4, None, "same"),
    (None, "", "same"),
    (-1, "https://example.org/", None),
    (7, "https://example.org/", ""),
    (None, None, "only null ids"),
    (None, None, "only null ids"),
    (8, "https://example.org/long", LONG_TEXT),
]


def make_warc_record(body: bytes, *fields: str) -> bytes:
    header = [
        "WARC/1.0",
        "WARC-Type: resource",
        *fields,
        f"content-length: {len(body)}",
        "",
        "",
    ]
    return "\r\n".join(header).encode() + body + b"\r\n\r\n"


def write_package(spark, path, members: dict[str, bytes], method=zipfile.ZIP_STORED):
    with zipfile.ZipFile(path, "w", method) as package:
        for name, content in members.items():
            package.writestr(name, content)
    return spark.createDataFrame([(str(path),)], "package string")


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    contents = {
        "empty": b"",
        "é/stored": bytes(range(256)),
        "small": b"x",
        "packed": LONG_TEXT.encode(),
    }
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        for name, content in contents.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED * (name == "packed"), 1
            )
        package.writestr("two.gz", gzip.compress(b"one ") + gzip.compress(b"two"))
        package.comment = b"PK\x05\x06 in a comment is not the end record"
    assert (b"PK\x06\x06" in data.getvalue()[-300:]) == zip64
    file = pa.BufferReader(data.getvalue())
    actual = {
        member.name: b"".join(read_member_blocks(file, member))
        for member in list_members(file)
    }
    assert actual == {**contents, "two.gz": b"one two"}


@pytest.mark.parametrize(
    "data", [b"", b"PK\x05\x06", b"not a package at all, but long enough"]
)
def test_rejects_invalid_zip_files(data):
    with pytest.raises(zipfile.BadZipFile):
        list(list_members(pa.BufferReader(data)))


def test_rejects_corrupt_warc_records():
    with pytest.raises(ValueError, match="whole"):
        parse_record(make_warc_record(b"0123456789")[:-8])
    with pytest.raises(ValueError, match="digest"):
        parse_record(make_warc_record(b"x", f"WARC-Payload-Digest: sha1:{'A' * 32}"))


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, without_broadcasts):
    packages = write_packages(
        pages(spark, ROWS), str(tmp_path / "a b"), package_bytes=600
    )
    (tmp_path / "a b" / "left-by-a-failed-attempt.wacz").write_bytes(b"PK")
    assert packages.count() > 3
    records = read_records(read_index(packages))
    responses = [
        row for row in ROWS if row[0] not in (4, 7) and row != (None, "", "same")
    ]
    assert to_multiset(
        records.where("record_type = 'response'"), "page_id", "payload"
    ) == Counter((page_id, (html or "").encode()) for page_id, _, html in responses)
    revisits = resolve_revisits(records).where("record_type = 'revisit'")
    assert to_multiset(
        revisits, "page_id", "url", "payload_bytes", "refers_to"
    ) == Counter(
        [
            (4, "about:blank", 4, 3),
            (None, "about:blank", 4, 3),
            (7, "https://example.org/", 0, -1),
        ]
    )


def test_packages_follow_wacz_layout_and_support_random_access(spark, tmp_path):
    input_pages = pages(spark, ROWS[:7]).coalesce(1)
    packages = write_packages(input_pages, str(tmp_path), min_revisit_bytes=1)
    with zipfile.ZipFile(next(tmp_path.glob("*.wacz"))) as package:
        assert package.testzip() is None
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(
                b": revisit\r\n"
            )
            == 2
        )
        lines = package.read("indexes/index.cdxj").splitlines()
        assert lines == sorted(lines)
        assert len(json.loads(package.read("datapackage.json"))["resources"]) == 2
    records = read_records(read_index(packages).where("url = 'https://example.org/'"))
    assert to_multiset(records, "page_id", "record_type") == Counter(
        [(-1, "response"), (7, "response")]
    )


def test_reads_third_party_package(spark, tmp_path):
    warcs = {
        "a.warc": make_warc_record(b"first"),
        "b.warc.gz": gzip.compress(make_warc_record(b"second")),
    }
    entries = [
        {"filename": n, "offset": "3", "length": str(len(warcs[n]))} for n in warcs
    ]
    index = "!meta 0 {}\n" + "\n".join(
        f"key 2025 {json.dumps(entry)}" for entry in entries
    )
    members = {f"archive/{name}": b"..." + content for name, content in warcs.items()}
    members["indexes/index.cdx.gz"] = gzip.compress(index.encode())
    records = read_records(
        read_index(write_package(spark, tmp_path / "p.wacz", members))
    )
    assert to_multiset(records, "payload") == Counter([(b"first",), (b"second",)])


@pytest.mark.parametrize(
    ("members", "method", "message"),
    [
        ({"a.warc": b"x"}, zipfile.ZIP_STORED, "has no index"),
        ({"a.warc": b"x", "i.cdxj": b""}, zipfile.ZIP_DEFLATED, "compresses a WARC"),
        (
            {"a.warc": b"x", "i.cdxj": b'k 1 {"filename": "b"}'},
            zipfile.ZIP_STORED,
            "bad index",
        ),
    ],
)
def test_invalid_package_raises_instead_of_dropping_records(
    spark, tmp_path, members, method, message
):
    with pytest.raises(Exception, match=message):
        read_index(write_package(spark, tmp_path / "p.wacz", members, method)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    packages = write_packages(pages(spark, []), str(tmp_path))
    assert resolve_revisits(read_records(read_index(packages))).count() == 0


def test_sample_pages_with_duplicates_match_reference_sql(spark, sample, tmp_path):
    input_pages = spark.read.parquet(f"{sample}/pages.parquet")
    duplicates = input_pages.selectExpr(
        "1000 - page_id AS page_id", "url", "if(page_id < 99, html, NULL)"
    )
    input_pages.union(duplicates).toPandas().to_parquet(tmp_path / "pages.parquet")
    expected = run_sql(tmp_path, "pages", ARCHIVED_PAGES_SQL)
    assert_rows(archived_pages(spark, str(tmp_path)), to_sorted_tuples(expected))
