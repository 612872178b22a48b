"""Read ZIP-packaged web archives without extracting them.

Three distributed steps each use only byte-range reads: locate the indexes and WARC files from the ZIP directories,
locate every record from the indexes, then fetch the records individually. Index entries are exposed as a DataFrame,
so they can be filtered before any record is read, and a large archive is split across many tasks.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache, partial
from gzip import BadGzipFile
from hashlib import sha1
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskscope.llm.archives.records import (
    REVISIT,
    REVISIT_MIME,
    WarcRecord,
    format_base32_digest,
    parse_record,
)
from deskscope.llm.archives.storage import resolve_filesystem
from deskscope.llm.archives.zip_directory import (
    STORED,
    ArchiveError,
    ZipMember,
    inflate,
    read_blocks,
    read_directory,
)
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.session import checkpoint_dataframe, get_shuffle_partitions

INDEX_SPLIT_BYTES = 16 << 20
BATCH_ROWS, BATCH_BYTES = 4096, 16 << 20

_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")

_SPLIT_SCHEMA = "archive string, index string, start long, end long"
_INDEX_ENTRY_SCHEMA = "archive string, offset long, length long, url string, digest string, is_revisit boolean"
_RECORD_SCHEMA = (
    "page_id long, url string, captured_at string, record_type string, refers_to long, "
    "payload binary, payload_digest string, archive string, offset long"
)


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    filesystem, path = resolve_filesystem(archive)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, EOFError, BadGzipFile, struct.error, zlib.error) as error:
            raise ArchiveError(f"{archive}: {error}") from error


def _map_partitions(df: DataFrame, partition_func, schema: str) -> DataFrame:
    """Apply ``partition_func``, which takes and yields row dicts, to each partition and emit size-limited batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for row in partition_func(
            row for batch in batches for row in batch.to_pylist()
        ):
            buffered_rows.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if len(buffered_rows) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _is_uncompressed(name: str, member: ZipMember) -> bool:
    return member.method == STORED and not name.endswith(".gz")


def _plan_index_splits(split_bytes: int, archives: Iterable[dict]) -> Iterator[dict]:
    for archive in map(itemgetter("archive"), archives):
        with _open_archive(archive) as file:
            indexes = {
                name: member
                for name, member in read_directory(file).items()
                if _INDEX_NAME_PATTERN.fullmatch(name)
            }
            if not indexes:
                raise ArchiveError("The package has no CDXJ index.")
        for name, member in indexes.items():
            split_size = (
                split_bytes if _is_uncompressed(name, member) else max(member.size, 1)
            )
            for start in range(0, member.size, split_size):
                yield {
                    "archive": archive,
                    "index": name,
                    "start": start,
                    "end": start + split_size,
                }


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        *complete_lines, partial_line = (partial_line + block).split(b"\n")
        yield from complete_lines
    yield partial_line


def _read_index_lines(
    file: pa.NativeFile, name: str, member: ZipMember, start: int, end: int
) -> Iterator[bytes]:
    """Yield the lines starting in ``[start, end)`` of an uncompressed index, or all lines of a compressed one."""
    position = max(start - 1, 0)
    blocks = read_blocks(file, member.start + position, member.start + member.size)
    if not _is_uncompressed(name, member):
        blocks = blocks if member.method == STORED else inflate(blocks, is_gzip=False)
        yield from _iter_lines(
            inflate(blocks, is_gzip=True) if name.endswith(".gz") else blocks
        )
        return
    for line in _iter_lines(blocks):
        if position >= end:
            return
        if position >= start:
            yield line
        position += len(line) + 1


def _resolve_entry_offset(entry: dict, members: dict[str, ZipMember]) -> dict:
    """Validate an index entry and return it with its offset relative to the start of the ZIP file."""
    if missing_fields := [
        name for name in ("filename", "offset", "length") if entry.get(name) is None
    ]:
        raise ArchiveError(f"An index entry has no {missing_fields[0]}.")
    member = members.get(f"archive/{entry['filename']}")
    offset = int(entry["offset"])
    length = int(entry["length"])
    if (
        member is None
        or member.method != STORED
        or not 0 <= offset <= offset + length <= member.size
    ):
        raise ArchiveError(
            f"The index points outside the stored members, at {offset} in {entry['filename']}."
        )
    return {
        "offset": member.start + offset,
        "length": length,
        "url": entry.get("url"),
        "digest": entry.get("digest"),
        "is_revisit": entry.get("mime") == REVISIT_MIME,
    }


def _read_index_entries(splits: Iterable[dict]) -> Iterator[dict]:
    for split in splits:
        with _open_archive(split["archive"]) as file:
            members = read_directory(file)
            for line in _read_index_lines(
                file,
                split["index"],
                members[split["index"]],
                split["start"],
                split["end"],
            ):
                if line.strip() and not line.startswith(b"!meta "):
                    yield _resolve_entry_offset(
                        json.loads(line.split(b" ", 2)[-1]), members
                    ) | {"archive": split["archive"]}


def _read_record(archive: str, offset: int, length: int) -> WarcRecord:
    with _open_archive(archive) as file:
        return parse_record(file.read_at(length, offset))


def _fetch_records(entries: Iterable[dict]) -> Iterator[dict]:
    read_original = lru_cache(maxsize=8)(_read_record)
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        with _open_archive(archive) as file:
            for entry in archive_entries:
                record = parse_record(file.read_at(entry["length"], entry["offset"]))
                original = entry["original"] and read_original(**entry["original"])
                payload_record = (
                    original if record.headers.get("warc-type") == REVISIT else record
                )
                yield {
                    "page_id": record.page_id(),
                    "url": record.headers.get("warc-target-uri"),
                    "captured_at": record.headers.get("warc-date"),
                    "record_type": record.headers.get("warc-type"),
                    "refers_to": original and original.page_id(),
                    "payload": payload_record and payload_record.payload,
                    "payload_digest": payload_record
                    and format_base32_digest(sha1(payload_record.payload).digest()),
                    "archive": archive,
                    "offset": entry["offset"],
                }


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``*.wacz`` paths in a directory as an ``archive`` column, without opening any files."""
    files_df = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.select(F.col("path").alias("archive"))


def read_index(
    archives_df: DataFrame, split_bytes: int = INDEX_SPLIT_BYTES
) -> DataFrame:
    """Return one row per indexed record: ``archive``, ``offset``, ``length``, ``url``, ``digest`` and ``is_revisit``.

    Indexes may be uncompressed, gzipped or deflated; uncompressed ones are read in parallel splits of ``split_bytes``.
    Null paths are skipped and duplicate paths are read once. A corrupt archive fails the job with an error naming it.
    """
    num_partitions = get_shuffle_partitions(archives_df.sparkSession)
    paths_df = (
        archives_df.select("archive")
        .dropna()
        .repartition(num_partitions, "archive")
        .distinct()
    )
    splits_df = _map_partitions(
        paths_df, partial(_plan_index_splits, split_bytes), _SPLIT_SCHEMA
    )
    return checkpoint_dataframe(
        _map_partitions(
            splits_df.repartition(num_partitions, "archive", "index", "start"),
            _read_index_entries,
            _INDEX_ENTRY_SCHEMA,
        )
    )


def read_records(
    index_df: DataFrame, selected_df: DataFrame | None = None
) -> DataFrame:
    """Fetch the records for ``selected_df``, a subset of ``index_df`` that defaults to the full index.

    Each row has ``page_id``, ``url``, ``captured_at``, ``record_type``, ``refers_to``, the full ``payload``, the base32
    SHA-1 ``payload_digest`` of the bytes read, ``archive`` and ``offset``. For a revisit, ``payload`` and ``refers_to``
    are the payload and page id of the first response in ``index_df`` with the same digest, in any archive; both are
    null if there is no match. Duplicate records are preserved, and an empty index returns no rows.
    """
    location_cols = ["archive", "offset", "length"]
    revisit_digests_df = index_df.where("is_revisit").select("digest").distinct()
    originals_df = checkpoint_dataframe(
        index_df.where(~F.col("is_revisit"))
        .groupBy("digest")
        .agg(F.min(F.struct(*location_cols)).alias("original"))
        .join(revisit_digests_df, "digest", "left_semi")
        .withColumn("is_revisit", F.lit(True))
    )
    entries_df = (index_df if selected_df is None else selected_df).select(
        *location_cols, "digest", "is_revisit"
    )
    resolved_df = broadcast_or_salted_join(
        entries_df, originals_df, ["digest", "is_revisit"], location_cols, "left"
    ).select(*location_cols, "original")
    partitioned_df = resolved_df.repartitionByRange(
        get_shuffle_partitions(index_df.sparkSession), *location_cols
    )
    return _map_partitions(
        partitioned_df.sortWithinPartitions(*location_cols),
        _fetch_records,
        _RECORD_SCHEMA,
    )
