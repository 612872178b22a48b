"""Detect benchmark contamination in documents using word-level fuzzy matching.

An item of m words may differ from a match by up to k word edits. If it is split into k + 1 segments, every match must
contain at least one segment unchanged (the pigeonhole principle). Segments are looked up by hash at each word position
in a document, and only the spans around the hits are verified with the bit-parallel edit distance algorithm of
Myers (1999). There are no false negatives.

Matching ignores case and punctuation. The benchmark is processed in blocks of bounded size. Each block takes one scan
of the documents and shuffles no document text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.llm.common.batches import map_text_chunks, text_chunks
from deskscope.llm.common.rows import (
    ROW_KEY,
    drop_rows_by_key,
    join_document_results,
    row_key,
)
from deskscope.llm.common.words import bare_words, ngram_hashes
from deskscope.session import checkpoint_dataframe

_MATCH_FIELDS = ("item_id", "item_words", "distance", "end_word")
_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name} long' for name in _MATCH_FIELDS)}>>"
)
_BITMAP_BITS = 22


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching benchmark items against documents.

    Up to ``error_percent`` of an item's words, rounded down, may be substituted, deleted or inserted. Items with fewer
    than ``min_words`` words are too short to indicate contamination and never match. About ``block_bytes`` of benchmark
    text are held in memory at a time; the block size doesn't affect the results.
    """

    error_percent: int = 20
    min_words: int = 4
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if not (0 <= self.error_percent < 100 and self.min_words > 0):
            raise ValueError(f"Not a usable search: {self}")

    def budget(self, word_count: int) -> int:
        """Return the maximum edit distance allowed for an item of ``word_count`` words."""
        return word_count * self.error_percent // 100


def find_best_fuzzy_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    best_match = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
        if distance < best_match[0]:
            best_match = (distance, end)
    return best_match


class BenchmarkSegmentIndex:
    """An index of segment hashes for one block of benchmark items."""

    def __init__(self, items: pa.Table, config: ContaminationConfig):
        self.search = config
        self.item_ids = items["item_id"].to_pylist()
        self.item_words = []
        for words in map(bare_words, text_chunks(items["text"].combine_chunks())):
            self.item_words += np.split(words.hashes(), words.bounds[1:-1])

        segments, self.piece_lengths = set(), set()
        for item_index, words in enumerate(self.item_words):
            if len(words) >= config.min_words:
                for segment in np.array_split(words, config.budget(len(words)) + 1):
                    segments.add(
                        (int(ngram_hashes(segment, len(segment))[0]), item_index)
                    )
                    self.piece_lengths.add(len(segment))
        self.piece_hashes, self.piece_items = (
            np.array(sorted(segments), np.uint64).reshape(-1, 2).T.copy()
        )
        self.bitmap = np.zeros(1 << _BITMAP_BITS, bool)
        self.bitmap[self.piece_hashes >> (64 - _BITMAP_BITS)] = True

    def _hits(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return one row per hit, sorted by word position: the position and the index range of segments starting there."""
        hits_per_length = [np.empty((0, 3), np.int64)]
        for length in self.piece_lengths:
            window_hashes = ngram_hashes(word_hashes, length)
            positions = np.flatnonzero(
                self.bitmap[window_hashes >> (64 - _BITMAP_BITS)]
            )
            lo, hi = (
                np.searchsorted(self.piece_hashes, window_hashes[positions], side)
                for side in ("left", "right")
            )
            hits_per_length.append(np.column_stack([positions, lo, hi])[lo < hi])
        hits = np.concatenate(hits_per_length)
        return hits[np.argsort(hits[:, 0])]

    def _verified(
        self, word_hashes: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield each item's best match in one document. Overlapping candidate spans are merged before verification."""
        spans_by_item = defaultdict(list)
        for position, lo, hi in hits.tolist():
            for item_index in self.piece_items[lo:hi].tolist():
                max_match_length = len(
                    self.item_words[item_index]
                ) + self.search.budget(len(self.item_words[item_index]))
                if (
                    spans_by_item[item_index]
                    and spans_by_item[item_index][-1][1] >= position - max_match_length
                ):
                    spans_by_item[item_index][-1][1] = position + max_match_length
                else:
                    spans_by_item[item_index].append(
                        [
                            max(position - max_match_length, 0),
                            position + max_match_length,
                        ]
                    )
        for item_index, spans in spans_by_item.items():
            pattern = self.item_words[item_index].tolist()
            span_matches = (
                (
                    start,
                    *find_best_fuzzy_match(pattern, word_hashes[start:stop].tolist()),
                )
                for start, stop in spans
            )
            distance, end = min(
                (distance, start + end) for start, distance, end in span_matches
            )
            if distance <= self.search.budget(len(pattern)):
                yield self.item_ids[item_index], len(pattern), distance, end

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of matching benchmark items for each text."""
        words = bare_words(texts)
        word_hashes = words.hashes()
        hits = self._hits(word_hashes)
        hit_bounds = np.searchsorted(hits[:, 0], words.bounds).tolist()
        matches_per_text = [
            (
                list(
                    self._verified(
                        word_hashes[start:end], hits[hit_start:hit_end] - [start, 0, 0]
                    )
                )
                if hit_start < hit_end
                else []
            )
            for (start, end), (hit_start, hit_end) in zip(
                pairwise(words.bounds.tolist()), pairwise(hit_bounds)
            )
        ]
        return pa.array(
            matches_per_text,
            pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS])),
        )


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document row (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``) it contains.

    The output columns are ``row_key``, ``doc_id``, ``item_id``, ``item_words``, ``distance`` (the minimum edit distance)
    and ``end_word`` (the exclusive end offset, in words, of the document's first match at that distance).

    Texts are never truncated, and null or empty texts on either side never match. Benchmark items are deduplicated,
    null IDs are preserved, and other columns are ignored. The result is empty if either input is empty.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).filter(F.col("text") != "")
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_count = max(math.ceil(total_bytes / config.block_bytes), 1)
    match_dfs = []
    for block_id in range(block_count):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count)) == block_id
        ).distinct()
        matches = map_text_chunks(
            BenchmarkSegmentIndex(block_df.toArrow(), config).matches,
            F.col("text"),
            _MATCHES_SCHEMA,
        )
        match_dfs.append(
            checkpoint_dataframe(
                docs_df.select(row_key().alias(ROW_KEY), "doc_id", F.inline(matches))
            )
        )
    return reduce(DataFrame.union, match_dfs)


def contamination_report(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, number of matching items (``n_items``) and closest match.

    The closest match has the smallest ``distance``, with ties broken by the smallest ``item_id``. Both are null for
    uncontaminated documents.
    """
    match_summary_df = (
        find_benchmark_matches(docs_df, benchmark_df, config)
        .distinct()
        .groupBy(ROW_KEY)
        .agg(
            F.count("*").alias("n_items"),
            F.min(F.struct("distance", "item_id")).alias("closest"),
        )
    )
    return join_document_results(docs_df, match_summary_df).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.distance",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows that contain any benchmark item, preserving all columns."""
    return drop_rows_by_key(
        docs_df,
        row_key(),
        find_benchmark_matches(docs_df, benchmark_df, config).select(ROW_KEY),
    )
