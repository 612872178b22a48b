"""Write pages to ZIP-packaged web archives (WACZ), deduplicating identical payloads."""

from __future__ import annotations

import json
import re
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from hashlib import sha256
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.llm.archives.records import (
    PAGE_ID_HEADER,
    RESPONSE,
    REVISIT,
    REVISIT_MIME,
    format_base32_digest,
    format_record,
)
from deskscope.llm.archives.storage import resolve_filesystem
from deskscope.llm.common.rows import split_by_bloom_filter
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.session import checkpoint_dataframe
from deskscope.sources.files import HadoopFileSystem

# Each package's index is sorted in memory, so a task rolls over to a new package after this many records.
RECORDS_PER_PACKAGE = 100_000

_WARC_NAME = "data.warc.gz"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def _surt_key(url: str) -> str:
    """Return the SURT sort key for a URL: lowercased, with the host labels reversed."""
    host, path_and_query = re.match(
        r"(?:.*?://)?([^/?#]*)([^#]*)", url.lower()
    ).groups()
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}){path_and_query or '/'}"


def _serialize_pages(
    pages: Iterable[dict], captured_at: datetime, index_lines: list[bytes]
) -> Iterator[bytes]:
    """Yield a WARC record for each page and append its CDXJ line to ``index_lines``."""
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    offset = 0
    for page in pages:
        url = quote(page["url"] or "about:blank", string.punctuation)
        digest = f"sha1:{format_base32_digest(page['digest'])}"
        is_revisit = page["refers_to"] is not None
        headers = {
            "WARC-Type": REVISIT if is_revisit else RESPONSE,
            "WARC-Record-ID": _record_id(page["page_id"], digest),
            "WARC-Date": warc_date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": digest,
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
            "WARC-Refers-To": (
                _record_id(page["refers_to"], digest) if is_revisit else None
            ),
            PAGE_ID_HEADER: page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        record = format_record(
            headers, _HTTP_HEADER_TEMPLATE % page["size"] + page["payload"]
        )
        entry = {
            "url": url,
            "mime": REVISIT_MIME if is_revisit else "text/html",
            "status": 200,
            "digest": digest,
        }
        entry |= {"filename": _WARC_NAME, "offset": offset, "length": len(record)}
        index_lines.append(
            f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
        )
        offset += len(record)
        yield record


def _write_zip_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    """Write an uncompressed ZIP member and return its resource entry for the package manifest."""
    digest, size = sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _write_package(location: str, pages: Iterable[dict], captured_at: datetime) -> int:
    """Write one WACZ package and return its record count.

    Writes to a hidden temporary file first, so a failed task leaves no partial package and is safe to retry.
    """
    filesystem, path = resolve_filesystem(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.pending"
    index_lines = []
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, buffer_size=1 << 20
    ) as stream, zipfile.ZipFile(stream, "w") as package:
        resources = [
            _write_zip_member(
                package,
                f"archive/{_WARC_NAME}",
                _serialize_pages(pages, captured_at, index_lines),
            )
        ]
        resources.append(
            _write_zip_member(package, "indexes/index.cdxj", sorted(index_lines))
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _write_zip_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    filesystem.move(temp_path, path)
    return len(index_lines)


def _write_packages(
    folder: str,
    captured_at: datetime,
    records_per_package: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for package_number, first_page in enumerate(pages):
        location = f"{folder}/part-{TaskContext.get().partitionId():05}-{package_number:03}.wacz"
        record_count = _write_package(
            location,
            chain([first_page], islice(pages, records_per_package - 1)),
            captured_at,
        )
        yield pa.record_batch({"archive": [location], "records": [record_count]})


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = datetime(1970, 1, 1),
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) and return each ``archive`` with its ``records`` count.

    ``folder`` must be a new or empty directory, given as an absolute path or URI accessible to all executors. The
    payload is the UTF-8 encoded HTML, with no size limit; null HTML produces an empty payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the smallest ID (nulls last) are
    written as response records, and the rest as revisit records that refer to them. Smaller payloads are always
    written as response records.

    A null or empty URL becomes ``about:blank``. Whitespace, control and non-ASCII characters in URLs are
    percent-encoded. ``captured_at`` is in UTC. Other columns are ignored, and empty input produces no archives.
    """
    if HadoopFileSystem(pages_df.sparkSession).children(folder):
        raise FileExistsError(
            f"Archives are only written to a new or empty folder, and {folder} isn't."
        )
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    originals_df = checkpoint_dataframe(
        payloads_df.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        payloads_df, F.col("digest"), originals_df.select("digest")
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    records_df = (
        broadcast_or_salted_join(
            candidates_df, originals_df, ["digest"], ["page_id"], "left"
        )
        .unionByName(unmatched_df, allowMissingColumns=True)
        .withColumns(
            {
                "refers_to": refers_to,
                "payload": F.when(refers_to.isNull(), F.col("payload")).otherwise(b""),
            }
        )
        .drop("original")
    )
    write_partition = partial(
        _write_packages, folder.rstrip("/"), captured_at, records_per_package
    )
    return checkpoint_dataframe(
        records_df.mapInArrow(write_partition, "archive string, records long")
    )
