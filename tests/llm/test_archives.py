"""Tests for web archive round trips and compatibility with Python's zipfile and third-party package layouts."""

from __future__ import annotations

import gzip
import io
import json
import zipfile
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from deskscope.llm.archives.reader import list_archives, read_index, read_records
from deskscope.llm.archives.records import format_record, parse_record
from deskscope.llm.archives.writer import write_archives
from deskscope.llm.archives.zip_directory import ArchiveError, read_directory
from tests.llm.corpus import generate_text, table
from tests.support import assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def _create_pages_df(spark, pages):
    return table(
        spark,
        [dict(zip(("page_id", "url", "html"), page)) for page in pages],
        PAGE_SCHEMA,
    )


def _build_zip(members: dict[str, bytes], deflated=(), comment: bytes = b"") -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def _build_external_warc_record(record_type: str, url: str, body: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: {url}\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def _build_index_line(filename: str, record: bytes, **fields) -> bytes:
    entry = {"filename": filename, "offset": "0", "length": str(len(record)), **fields}
    return f"com,example)/ 20240101000000 {json.dumps(entry)}\n".encode()


@pytest.mark.parametrize("largest_plain_value", [zipfile.ZIP64_LIMIT, 100])
def test_locates_members_in_zip_and_zip64_files(monkeypatch, largest_plain_value):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", largest_plain_value)
    members = {
        "a": b"first" * 100,
        "é/b": b"PK\x05\x06",
        "empty": b"",
        "c": b"last" * 100,
    }
    data = _build_zip(
        members,
        comment=b"PK\x05\x06 in a comment that is long enough to pass for a record",
    )
    assert (b"PK\x06\x06" in data) == (largest_plain_value == 100)
    directory = read_directory(pa.BufferReader(data))
    assert {
        name: data[member.start : member.start + member.size]
        for name, member in directory.items()
    } == members


@pytest.mark.parametrize("kept_bytes", [0, 10, -5])
def test_rejects_truncated_file(kept_bytes):
    with pytest.raises(ArchiveError, match="cut off"):
        read_directory(pa.BufferReader(_build_zip({"a": b"content"})[:kept_bytes]))


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    warc_like_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_html = generate_text(Random(10), 400_000)
    cases = [
        (
            5,
            "http://a.example/x y\r\né",
            warc_like_html,
            "http://a.example/x%20y%0D%0A%C3%A9",
            -2,
        ),
        (-2, "http://b.example/", warc_like_html, "http://b.example/", None),
        (-2, "http://b.example/", warc_like_html, "http://b.example/", None),
        (None, None, warc_like_html, "about:blank", -2),
        (None, "", "unnamed page", "about:blank", None),
        (6, "u", long_html, "u", None),
        (7, "u", long_html, "u", 6),
        *[
            (page_id, "u", html, "u", None)
            for page_id, html in enumerate([None, "", "tiny", "tiny"], 8)
        ],
    ]
    archives_df = write_archives(
        _create_pages_df(spark, cases),
        str(tmp_path / "a b"),
        min_revisit_bytes=5,
        records_per_package=2,
    )
    assert sum(row["records"] for row in collect_rows(archives_df)) == len(cases)
    index_df = read_index(list_archives(spark, str(tmp_path)), split_bytes=100)
    expected = [
        {
            "page_id": page_id,
            "url": url,
            "payload": (html or "").encode(),
            "record_type": "response" if refers_to is None else "revisit",
            "refers_to": refers_to,
        }
        for page_id, _, html, url, refers_to in cases
    ]
    assert_same_rows(
        collect_rows(read_records(index_df).select(*expected[0])), expected
    )
    single_site_df = read_records(
        index_df, index_df.filter(F.col("url").contains("a.example"))
    )
    assert collect_rows(single_site_df.select(*expected[0])) == expected[:1]


def test_packages_are_interoperable_and_never_overwritten(spark, tmp_path):
    pages_df = _create_pages_df(
        spark,
        [
            (page_id, f"https://www.s{-page_id}.example/", f"<p>{page_id}")
            for page_id in range(9)
        ],
    )
    write_archives(pages_df, str(tmp_path))
    for path in tmp_path.iterdir():
        with zipfile.ZipFile(path) as package:
            lines = package.read("indexes/index.cdxj").splitlines()
            assert (
                package.testzip() is None
                and lines == sorted(lines)
                and lines[0].startswith(b"example,s")
            )
            assert gzip.decompress(package.read("archive/data.warc.gz")).count(
                b"WARC/1.1\r\n"
            ) == len(lines)
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{sha256(package.read(resource['path'])).hexdigest()}"
                )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_reads_compressed_indexes_uncompressed_records_and_orphan_revisits(
    spark, tmp_path
):
    uncompressed = _build_external_warc_record("resource", "one", b"plain")
    orphan_revisit = _build_external_warc_record("revisit", "three", b"")
    compressed = gzip.compress(
        _build_external_warc_record("resource", "two", b"packed")
    )
    blocks = [
        b"!meta 0 {}\n",
        _build_index_line("1.warc", uncompressed),
        _build_index_line("2.warc.gz", compressed),
    ]
    members = {
        "archive/1.warc": uncompressed,
        "archive/2.warc.gz": compressed,
        "archive/3.warc": orphan_revisit,
    }
    members["indexes/index.cdx.gz"] = b"".join(map(gzip.compress, blocks))
    members["indexes/more.cdx"] = _build_index_line(
        "3.warc", orphan_revisit, mime="warc/revisit"
    )
    (tmp_path / "foreign.wacz").write_bytes(
        _build_zip(members, deflated=["indexes/more.cdx"])
    )
    archives_df = list_archives(spark, str(tmp_path))
    records = collect_rows(
        read_records(
            read_index(archives_df.union(archives_df).union(spark.sql("VALUES (NULL)")))
        )
    )
    assert sorted((row["url"], row["payload"]) for row in records) == [
        ("one", b"plain"),
        ("three", None),
        ("two", b"packed"),
    ]


def test_deflated_warc_error_includes_package_name(spark, tmp_path):
    record = _build_external_warc_record("resource", "one", b"plain")
    members = {
        "archive/1.warc": record,
        "indexes/index.cdxj": _build_index_line("1.warc", record),
    }
    (tmp_path / "squeezed.wacz").write_bytes(
        _build_zip(members, deflated=["archive/1.warc"])
    )
    with pytest.raises(PythonException, match="squeezed.wacz"):
        read_index(list_archives(spark, str(tmp_path)))


@pytest.mark.parametrize(
    ("header", "body", "payload"),
    [
        (
            b"Transfer-Encoding: chunked",
            b"3\r\na\r\n\r\nA;x=y\r\n0123456789\r\n0\r\n\r\n",
            b"a\r\n0123456789",
        ),
        (b"transfer-encoding:Chunked", b"0\r\nTrailer: 1\r\n\r\n", b""),
        (
            b"Transfer-Encoding: chunked",
            b"face\r\njoined already",
            b"face\r\njoined already",
        ),
        (
            b"X-Transfer-Encoding: chunked",
            b"1\r\na\r\n0\r\n\r\n",
            b"1\r\na\r\n0\r\n\r\n",
        ),
    ],
)
def test_decodes_chunked_transfer_encoding(header, body, payload):
    message = b"HTTP/1.1 200 OK\r\n%s\r\n\r\n%s" % (header, body)
    assert (
        parse_record(
            format_record({"Content-Type": "application/http"}, message)
        ).payload
        == payload
    )


@pytest.mark.parametrize(
    ("fields", "complaint"), [({}, "CRC"), ({"offset": None}, "no offset")]
)
def test_corruption_error_includes_package_name(spark, tmp_path, fields, complaint):
    # Simulate corruption by zeroing the record's checksum.
    record = gzip.compress(_build_external_warc_record("resource", "one", b"plain"))[
        :-8
    ] + bytes(8)
    members = {
        "archive/1.warc.gz": record,
        "indexes/index.cdxj": _build_index_line("1.warc.gz", record, **fields),
    }
    (tmp_path / "damaged.wacz").write_bytes(_build_zip(members))
    with pytest.raises(PythonException, match=f"damaged.wacz: .*{complaint}"):
        collect_rows(read_records(read_index(list_archives(spark, str(tmp_path)))))


def test_empty_input(spark, tmp_path):
    assert (
        collect_rows(
            read_records(
                read_index(write_archives(_create_pages_df(spark, []), str(tmp_path)))
            )
        )
        == []
    )
