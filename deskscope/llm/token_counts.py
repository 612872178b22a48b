"""Count byte-pair encoding (BPE) tokens without materializing them.

A text starts as a linked list of characters, and a heap holds the adjacent pairs that form a vocabulary piece. The
lowest-ranked pair, leftmost first, is merged until none is left. Each merge removes one symbol, so the token count
is the initial number of symbols minus the number of merges.

A merge cannot span two bytes that are never adjacent in any piece. Texts are split at those boundaries, mostly into
words, and each task caches the count for each distinct segment.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.llm.common.batches import (
    concat_text_bytes,
    arrow_to_numpy,
    map_text_chunks,
)
from deskscope.llm.sentencepiece_model import SPACE_MARK, Vocabulary, parse_vocabulary

# Per-task cache limits: the number of segments, and the size of each segment in bytes.
REMEMBERED_SEGMENTS = 600_000
MAX_CACHED_SEGMENT_BYTES = 40


def count_merges(segment: str, ranks: dict[str, int]) -> int:
    """Return the number of BPE merges applied to ``segment``."""
    size, get_rank = len(segment), ranks.get
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(segment[i : i + 2])) is not None
    ]
    heapify(heap)
    # Symbols are indexed by start offset. A symbol merged into its predecessor has its next pointer set to size.
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    n_merges = 0
    while heap:
        _, start, end = heappop(heap)
        right_start = next_start[start]
        if right_start == size or next_start[right_start] != end:
            continue
        next_start[start], next_start[right_start], prev_start[end] = end, size, start
        n_merges += 1
        if start and (rank := get_rank(segment[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(segment[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    return n_merges


class TokenCounter(dict):
    """A lazily populated cache of token counts, keyed by each segment's UTF-8 bytes."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.alphabet = frozenset(
            piece for piece in vocabulary.ranks if len(piece) == 1
        )
        self.can_cut = np.ones((256, 256), bool)
        self.can_cut[:, 0x80:0xC0] = False
        for piece in map(str.encode, vocabulary.ranks):
            self.can_cut[list(piece[:-1]), list(piece[1:])] = False

    def __missing__(self, encoded: bytes) -> int:
        segment = encoded.decode(errors="replace")
        n_symbols = len(segment)
        if not self.alphabet.issuperset(segment):
            n_symbols = sum(
                1 if character in self.alphabet else len(character.encode())
                for character in segment
            )
        n_tokens = n_symbols - count_merges(segment, self.vocabulary.ranks)
        if len(self) >= REMEMBERED_SEGMENTS:
            self.clear()
        if len(encoded) <= MAX_CACHED_SEGMENT_BYTES:
            self[encoded] = n_tokens
        return n_tokens

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        data, text_offsets = concat_text_bytes(
            normalized, b" " if self.vocabulary.leading_space else b""
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.can_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(segment_offsets) - 1, buffers
        ).dictionary_encode()
        token_counts = np.fromiter(
            map(self.__getitem__, arrow_to_numpy(segments.dictionary)), np.int64
        )
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(token_counts[segments.indices.to_numpy()])]
        )
        per_text_tokens = np.diff(
            cumulative_counts[np.searchsorted(segment_offsets, text_offsets)]
        )
        return pa.array(
            np.where(pc.binary_length(texts).to_numpy() > 0, per_text_tokens, 0)
        )


def count_tokens(
    docs: DataFrame, model_path: str | Path, limit: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` per row of ``docs`` (``doc_id``, ``text``).

    Counts match SentencePiece with the model file at ``model_path``, which only needs to exist on the driver. Texts
    are never truncated, and no BOS or EOS tokens are added. Special token strings are treated as ordinary text, and
    an out-of-vocabulary character counts as one token per byte. Null and empty texts count as 0, and ``over_limit``
    is true only for counts strictly above ``limit``. Rows are counted independently, regardless of id. Other columns
    are ignored, and empty input returns an empty result.
    """
    counter = TokenCounter(parse_vocabulary(Path(model_path).read_bytes()))
    counts = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        map_text_chunks(counter.count, F.col("text"), "long").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
