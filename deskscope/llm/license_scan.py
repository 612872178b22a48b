"""License detection by matching digests of canonicalized text.

Copies of a license often differ only cosmetically. Canonicalization removes copyright lines, list markers,
punctuation and whitespace, and normalizes case and spelling variants. Complete texts are then joined to the catalog
on their SHA-256 digest, so a license with even one word changed does not match the original.

A license is often only part of a document, so each paragraph and line is looked up as well as the full document.
So is any *passage*: a sequence of consecutive paragraphs with the same prefix and length as a catalog text. This
detects multi-paragraph licenses in source file headers without hashing every possible paragraph range.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskscope.llm.common.batches import (
    concat_text_bytes,
    arrow_to_numpy,
    map_text_chunks,
)
from deskscope.llm.common.rows import (
    ROW_KEY,
    join_document_results,
    row_key,
    split_by_bloom_filter,
)
from deskscope.llm.common.words import HASH_MULTIPLIER, bare_words
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.session import checkpoint_dataframe

SCOPES = ("document", "paragraph", "line", "passage")

# A text's signature is its canonical prefix and length. Signatures are hashed into a fixed-size prefilter bitmap.
PREFIX_BYTES = 8
PREFILTER_BITS = 19

# Maps spelling variants that are equivalent in a license to their canonical form.
CANONICAL_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_NON_ALNUM_PATTERN = r"[^\pL\pN]*"
_COPYRIGHT_LINE_PATTERN = rf"(?i)^{_NON_ALNUM_PATTERN}(copyright[\s:]*(\(c\)|©|\d{{4}}|[<\[{{])|©|\(c\)\s*(\d{{4}}|copyright))"
_RIGHTS_RESERVED_PATTERN = (
    rf"(?i)^{_NON_ALNUM_PATTERN}all rights reserved{_NON_ALNUM_PATTERN}$"
)
_LIST_MARKER_PATTERN = (
    rf"(?i)^{_NON_ALNUM_PATTERN}(\d{{1,2}}|[a-z]|[ivx]{{2,4}})[.)]\s+(\S)"
)

_SPANS_SCHEMA = (
    "array<struct<scope string, first_line long, last_line long, digest binary>>"
)
_PREFILTER_ENTRY_SCHEMA = "length long, opening_slot long, slot long"


def _canonicalize_lines(
    lines: pa.Array, first_lines: np.ndarray
) -> tuple[memoryview, np.ndarray]:
    """Canonicalize the lines and return their concatenated bytes and boundary offsets."""
    is_notice = arrow_to_numpy(pc.match_substring_regex(lines, _COPYRIGHT_LINE_PATTERN))
    follows_notice = np.roll(is_notice, 1)
    follows_notice[first_lines] = False
    is_notice = is_notice | (
        follows_notice
        & arrow_to_numpy(pc.match_substring_regex(lines, _RIGHTS_RESERVED_PATTERN))
    )
    stripped_lines = pc.replace_substring_regex(lines, _LIST_MARKER_PATTERN, r"\2")
    words = bare_words(
        pc.replace_substring(pc.if_else(is_notice, "", stripped_lines), "&", " and ")
    )

    vocabulary = pc.replace_substring(words.vocabulary, "https", "http").cast(
        pa.string()
    )
    variant_idx = pc.index_in(vocabulary, pa.array(list(CANONICAL_SPELLINGS)))
    canonical_vocabulary = pc.coalesce(
        pa.array(list(CANONICAL_SPELLINGS.values())).take(variant_idx), vocabulary
    )
    data, word_offsets = concat_text_bytes(canonical_vocabulary.take(words.codes))
    return data.data, word_offsets[words.bounds]


class _CanonicalLines(NamedTuple):
    """The non-empty canonicalized lines in a chunk of texts."""

    data: memoryview
    starts: np.ndarray
    ends: np.ndarray
    # Source text index and 1-based line number of each line.
    owners: np.ndarray
    numbers: np.ndarray

    def opens_text(self) -> np.ndarray:
        return np.diff(self.owners, prepend=-1) != 0

    def openings(self) -> np.ndarray:
        """Return the prefix at each line's start offset, packed into a uint64. It may extend past the line."""
        padded = bytes(self.data) + bytes(PREFIX_BYTES)
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)[self.starts]


def _non_empty_lines(texts: pa.Array) -> _CanonicalLines:
    lines = pc.split_pattern(texts, "\n")
    text_offsets = lines.offsets.to_numpy().astype(np.int64)
    data, offsets = _canonicalize_lines(lines.flatten(), text_offsets[:-1])
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    text_idx = np.searchsorted(text_offsets, non_empty_idx, "right") - 1
    return _CanonicalLines(
        data,
        offsets[non_empty_idx],
        offsets[non_empty_idx + 1],
        text_idx,
        non_empty_idx - text_offsets[text_idx] + 1,
    )


def _run_bounds(is_run_start: np.ndarray) -> np.ndarray:
    """Return the (first, last) line indices of each run, given a mask of run starts."""
    return np.column_stack(
        [np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))]
    )


def _prefilter_slots(prefixes: np.ndarray, lengths: np.ndarray | int = 0) -> np.ndarray:
    """Hash (prefix, length) signatures to prefilter slots, or prefixes alone if ``lengths`` is omitted."""
    hashes = (
        prefixes * HASH_MULTIPLIER + np.asarray(lengths, np.uint64)
    ) * HASH_MULTIPLIER
    return (hashes >> (64 - PREFILTER_BITS)).astype(np.int64)


def _prefilter_entries(texts: pa.Array) -> pa.Array:
    lines = _non_empty_lines(texts)
    first, last = _run_bounds(lines.opens_text()).T
    prefixes = np.zeros(len(texts), np.uint64)
    lengths = np.zeros(len(texts), np.int64)
    prefixes[lines.owners[first]] = lines.openings()[first]
    lengths[lines.owners[first]] = lines.ends[last] - lines.starts[first]
    fields = [lengths, _prefilter_slots(prefixes), _prefilter_slots(prefixes, lengths)]
    return pa.StructArray.from_arrays(fields, ["length", "opening_slot", "slot"])


class LicensePrefilter(NamedTuple):
    """The catalog's signature bitmap and maximum text length. A false positive only costs an extra digest."""

    marks: np.ndarray
    longest: int

    def passages(self, lines: _CanonicalLines, paragraphs: np.ndarray) -> np.ndarray:
        """Return the (first, last) line indices of each run of ``paragraphs`` whose signature passes the prefilter."""
        first_lines, last_lines = paragraphs.T
        prefixes = lines.openings()[first_lines]
        text_idx = lines.owners[first_lines]
        starts = lines.starts[first_lines]
        ends = lines.ends[last_lines]
        candidates = np.flatnonzero(self.marks[_prefilter_slots(prefixes)])
        length_stops = np.searchsorted(ends, starts[candidates] + self.longest, "right")
        text_stops = np.searchsorted(text_idx, text_idx[candidates], "right")
        matches = []
        for start_idx, stop_idx in zip(
            candidates, np.minimum(length_stops, text_stops)
        ):
            is_match = self.marks[
                _prefilter_slots(
                    prefixes[[start_idx]], ends[start_idx:stop_idx] - starts[start_idx]
                )
            ]
            matches += [
                (first_lines[start_idx], last)
                for last in last_lines[start_idx:stop_idx][is_match]
            ]
        return np.array(matches, np.int64).reshape(-1, 2)


def build_license_prefilter(catalog: DataFrame) -> LicensePrefilter:
    """Build a prefilter from the catalog's signatures, collecting at most one row per slot for any catalog size."""
    entries = catalog.select(
        map_text_chunks(
            _prefilter_entries, F.col("text"), _PREFILTER_ENTRY_SCHEMA
        ).alias("outline")
    ).select("outline.*")
    occupied_slots = (
        entries.filter(F.col("length") >= PREFIX_BYTES)
        .select(F.explode(F.array("opening_slot", "slot")).alias("slot"), "length")
        .groupBy("slot")
        .agg(F.max("length").alias("length"))
        .toArrow()
    )
    bitmap = np.zeros(1 << PREFILTER_BITS, bool)
    bitmap[occupied_slots["slot"].to_numpy()] = True
    return LicensePrefilter(bitmap, pc.max(occupied_slots["length"]).as_py() or 0)


def _span_digests(prefilter: LicensePrefilter | None, texts: pa.Array) -> pa.Array:
    """Compute digests of each text's distinct non-empty spans, labeling each span with its first matching scope."""
    lines = _non_empty_lines(texts)
    paragraphs = _run_bounds(
        lines.opens_text() | (np.diff(lines.numbers, prepend=0) != 1)
    )
    spans_by_scope = [
        _run_bounds(lines.opens_text()),
        paragraphs,
        _run_bounds(np.ones(len(lines.starts), bool)),
    ]
    if prefilter:
        spans_by_scope.append(prefilter.passages(lines, paragraphs))
    first, last = np.concatenate(spans_by_scope).T
    scope = np.repeat(
        np.arange(len(spans_by_scope)), [len(spans) for spans in spans_by_scope]
    )
    unique_idx = np.unique(first * len(lines.starts) + last, return_index=True)[1]
    first = first[unique_idx]
    last = last[unique_idx]
    scope = scope[unique_idx]

    byte_ranges = zip(lines.starts[first].tolist(), lines.ends[last].tolist())
    digests = pa.array(
        [sha256(lines.data[start:end]).digest() for start, end in byte_ranges],
        pa.binary(),
    )
    fields = [
        pa.array(SCOPES).take(scope),
        lines.numbers[first],
        lines.numbers[last],
        digests,
    ]
    return pa.ListArray.from_arrays(
        np.searchsorted(lines.owners[first], np.arange(len(texts) + 1)).astype(
            np.int32
        ),
        pa.StructArray.from_arrays(
            fields, ["scope", "first_line", "last_line", "digest"]
        ),
    )


def _explode_spans(text: Column, prefilter: LicensePrefilter | None = None) -> Column:
    return F.inline(
        map_text_chunks(partial(_span_digests, prefilter), text, _SPANS_SCHEMA)
    )


def license_digests(catalog: DataFrame) -> DataFrame:
    """Return each distinct full-text ``digest`` in the catalog with its minimum ``license_id``."""
    document_spans = (
        catalog.select("license_id", _explode_spans(F.col("text")))
        .filter(F.col("scope") == SCOPES[0])
        .dropna()
    )
    return document_spans.groupBy("digest").agg(F.min("license_id").alias("license_id"))


def find_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per license match in each row of ``docs`` (``doc_id``, ``text``).

    ``catalog`` has ``license_id`` and ``text`` columns and may contain several texts per license. The result has
    ``row_key``, ``doc_id``, ``license_id``, the match's ``scope``, and its 1-based ``first_line`` and ``last_line``.
    Matches nested inside a longer match, such as the sample notice in a license's appendix, are omitted.
    """
    catalog_digests = checkpoint_dataframe(license_digests(catalog))
    prefilter = build_license_prefilter(catalog)
    keyed_docs = docs.select(row_key().alias(ROW_KEY), "doc_id", "text")
    spans = keyed_docs.select(
        ROW_KEY, "doc_id", _explode_spans(F.col("text"), prefilter)
    )
    candidates, _ = split_by_bloom_filter(
        spans, F.col("digest"), catalog_digests.select("digest")
    )
    extent = F.struct("last_line", (-F.col("first_line")).alias("earliness"))
    is_outermost = extent == F.max(extent).over(
        Window.partitionBy(ROW_KEY).orderBy("first_line")
    )
    matches = broadcast_or_salted_join(
        candidates, catalog_digests, ["digest"], [ROW_KEY]
    ).withColumn("is_outermost", is_outermost)
    return matches.filter("is_outermost").select(
        ROW_KEY, "doc_id", "license_id", "scope", "first_line", "last_line"
    )


def license_report(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``has_license``, sorted ``licenses`` and ``is_license_text`` for each input row.

    ``is_license_text`` means the entire document matches, which rules out additional terms in other paragraphs.

    Texts are scanned in full regardless of length. Null, empty and copyright-only texts have no license. Duplicate
    rows and rows with a null id are reported normally. Other columns are ignored, and empty input gives an empty result.
    """
    licenses_by_row = (
        find_licenses(docs, catalog)
        .groupBy(ROW_KEY)
        .agg(
            F.collect_set("license_id").alias("licenses"),
            F.bool_or(F.col("scope") == SCOPES[0]).alias("is_whole"),
        )
    )
    return join_document_results(docs, licenses_by_row).select(
        "doc_id",
        F.col("licenses").isNotNull().alias("has_license"),
        F.sort_array(F.coalesce("licenses", F.array())).alias("licenses"),
        F.coalesce("is_whole", F.lit(False)).alias("is_license_text"),
    )
