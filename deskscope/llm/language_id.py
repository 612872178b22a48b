"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which
it was observed. Backing off to a shorter context costs an escape, whose count is the number of distinct bytes seen
in the longer context (method C), and excludes those bytes from shorter contexts. Counts are frozen after training,
so a text's exact code length is a sum over its bytes. The language with the shortest code length is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskscope.llm.common.batches import (
    concat_text_bytes,
    arrow_to_numpy,
    map_text_chunks,
    with_memory_release,
    text_chunks,
)
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.session import checkpoint_dataframe

UNDETERMINED = "und"
MAX_ORDER = 6

# Maximum number of precomputed code lengths per model, across all languages.
READY_CODE_LENGTHS = 1 << 19

# This byte never occurs in UTF-8, so it is safe to use as padding before a text.
_PADDING_BYTE = 0xFF
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


def _ngram_mask(order: int) -> int:
    """Return the bitmask for an integer-packed n-gram: ``order`` context bytes followed by the predicted byte."""
    return (1 << 8 * (order + 1)) - 1


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and each text's start offset. N-grams ending in padding separate texts."""
    data, offsets = concat_text_bytes(texts, bytes([_PADDING_BYTE]) * 7)
    padded = np.concatenate([data, np.full(8, _PADDING_BYTE, np.uint8)])
    return (
        np.ndarray(len(data), ">i8", padded, strides=1) & _ngram_mask(order),
        offsets[:-1],
    )


def _lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` present in ``sorted_keys`` and the indices of the matching keys."""
    indices = np.searchsorted(sorted_keys, values)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == values[found]
    return found, indices[found]


class ContextTreeLevel(NamedTuple):
    """Statistics for all contexts of a given length in a language's context tree."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # For each context, the total count of its observed bytes in the next shorter context.
    exclusions: np.ndarray


def _build_context_tree(nodes: pa.Table, order: int) -> list[ContextTreeLevel]:
    tree = []
    for length in range(order + 1):
        level = nodes.filter(pc.equal(nodes["length"], length)).sort_by("gram")
        ngrams = level["gram"].to_numpy()
        counts = level["count"].to_numpy()
        contexts, starts, escapes = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        suffix_counts = (
            tree[-1].counts[
                np.searchsorted(tree[-1].grams, ngrams & _ngram_mask(length - 1))
            ]
            if tree
            else counts
        )
        totals = np.add.reduceat(counts, starts)
        exclusions = np.add.reduceat(suffix_counts, starts)
        tree.append(
            ContextTreeLevel(ngrams, counts, contexts, totals, escapes, exclusions)
        )
    return tree


def gram_bits(tree: list[ContextTreeLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, including escapes."""
    bits = np.zeros(len(ngrams))
    excluded = np.zeros(len(ngrams), np.int64)
    is_pending = (ngrams & 0xFF) != _PADDING_BYTE
    for length, level in reversed(list(enumerate(tree))):
        rows = np.flatnonzero(is_pending)
        has_context, context_idx = _lookup_sorted(
            level.contexts, (ngrams[rows] & _ngram_mask(length)) >> 8
        )
        rows = rows[has_context]
        is_seen, ngram_idx = _lookup_sorted(
            level.grams, ngrams[rows] & _ngram_mask(length)
        )
        symbol_counts = level.escapes[context_idx]
        symbol_counts[is_seen] = level.counts[ngram_idx]
        bits[rows] += np.log2(
            (level.totals[context_idx] - excluded[rows] + level.escapes[context_idx])
            / symbol_counts
        )
        excluded[rows] = level.exclusions[context_idx]
        is_pending[rows[is_seen]] = False
    bits[is_pending] += np.log2(256 - len(tree[0].grams))
    return bits


def _distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, each byte's index into them, and each text's start offset."""
    ngrams, starts = _extract_ngrams(texts, order)
    # Without a size hint, pandas preallocates a hash table entry for every input byte.
    inverse, distinct = pd.factorize(ngrams, size_hint=1 << 17)
    return distinct, inverse, starts


@dataclass(frozen=True)
class LanguageModel:
    """A frozen context tree for each language, sorted by language name.

    The ``common`` n-grams recur across chunks, so their code lengths are precomputed for each language.
    """

    order: int
    trees: dict[str, list[ContextTreeLevel]]
    common: np.ndarray
    common_bits: dict[str, np.ndarray]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        distinct, inverse, starts = _distinct_ngrams(texts, self.order)
        # Binary search is much faster when the lookup values are sorted.
        sorted_idx = np.argsort(distinct)
        is_common, cache_idx = _lookup_sorted(self.common, distinct[sorted_idx])
        common_idx = sorted_idx[is_common]
        rare_idx = sorted_idx[~is_common]
        bits, lengths = np.empty(len(distinct)), []
        for language, tree in self.trees.items():
            bits[common_idx], bits[rare_idx] = self.common_bits[language][
                cache_idx
            ], gram_bits(tree, distinct[rare_idx])
            lengths.append(np.add.reduceat(bits[inverse], starts))
        return np.column_stack(lengths)

    def _predict(self, texts: pa.Array) -> pa.Array:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        has_letter = arrow_to_numpy(pc.match_substring_regex(texts, r"\pL"))
        language_idx = np.where(has_letter, bits.argmin(axis=1), len(self.trees))
        score = np.where(
            has_letter, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), 0.0
        )
        bits_per_byte = pa.array(
            min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
            mask=~has_letter,
        )
        languages = pa.array([*self.trees, UNDETERMINED]).take(language_idx)
        return pa.StructArray.from_arrays(
            [languages, score, bits_per_byte], ["lang_pred", "score", "bits_per_byte"]
        )

    def predict(self, text: Column) -> Column:
        """Predict the language of a text of any length as a struct of ``lang_pred``, ``score`` and ``bits_per_byte``.

        The score is the predicted language's posterior probability under a uniform prior; ties go to the first name
        in sort order. If the text is null or has no letters, or the model is empty, the result is ``und`` with score 0
        and null ``bits_per_byte``. Predictions depend only on the text, so duplicate rows get the same result.
        """
        if not self.trees:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
                f"struct<{_PREDICTION_SCHEMA}>"
            )
        return map_text_chunks(self._predict, text, _PREDICTION_SCHEMA)


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            chunks = text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            chunk_counts = [
                np.unique(_extract_ngrams(chunk, order)[0], return_counts=True)
                for chunk in chunks
            ]
            ngrams, inverse = np.unique(
                np.concatenate([ngrams for ngrams, _ in chunk_counts]),
                return_inverse=True,
            )
            counts = np.bincount(
                inverse, np.concatenate([counts for _, counts in chunk_counts])
            ).astype(np.int64)
            counts_batch = pa.record_batch(
                [pa.repeat(language, len(ngrams)), ngrams, counts],
                ["lang", "gram", "count"],
            )
            yield counts_batch.filter((ngrams & 0xFF) != _PADDING_BYTE)


def _prune_rare_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Keep each language's most frequent nodes, up to an equal share of ``max_nodes``.

    Pruning uses a minimum count, and no n-gram is more frequent than its suffix, so the result is still a valid tree.
    """
    histogram = checkpoint_dataframe(
        nodes.groupBy("lang", "count").agg(F.count("*").alias("nodes"))
    )
    nodes_per_language = max_nodes // max(
        histogram.select("lang").distinct().count(), 1
    )
    cumulative_nodes = F.sum("nodes").over(
        Window.partitionBy("lang").orderBy(F.desc("count"))
    )
    within_limit = histogram.withColumn("as_common", cumulative_nodes).where(
        F.col("as_common") <= nodes_per_language
    )
    thresholds = checkpoint_dataframe(
        within_limit.groupBy("lang").agg(F.min("count").alias("least"))
    )
    return (
        broadcast_or_salted_join(nodes, thresholds, ["lang"], ["gram"])
        .where(F.col("count") >= F.col("least"))
        .drop("least")
    )


def _most_frequent_ngrams(nodes: pa.Table, order: int, top_k: int) -> np.ndarray:
    """Return the ``top_k`` most frequent full-length n-grams across all languages, sorted by ascending value."""
    full_ngrams = nodes.select(["gram", "count"]).filter(
        pc.equal(nodes["length"], order)
    )
    ngrams, inverse = np.unique(full_ngrams["gram"].to_numpy(), return_inverse=True)
    return np.sort(
        ngrams[
            np.argsort(-np.bincount(inverse, full_ngrams["count"].to_numpy()))[:top_k]
        ]
    )


def train_language_model(
    docs: DataFrame, order: int = 4, max_nodes: int = 1_000_000
) -> LanguageModel:
    """Train a PPM model with contexts of up to ``order`` bytes on all rows with non-null ``text`` and ``lang``.

    Counting is distributed, covers each text in full and includes duplicate rows. The trees retain at most
    ``max_nodes`` counts in total, which bounds the size of the model collected to the driver and sent to executors.
    Other columns are ignored. If there is no labeled text, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}, not {order}.")
    labeled_docs = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    partial_counts = labeled_docs.mapInArrow(
        with_memory_release(partial(_count_ngrams, order)),
        "lang string, gram long, count long",
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    suffixes = F.array(
        *[F.col("gram").bitwiseAND(_ngram_mask(length)) for length in range(order + 1)]
    )
    nodes = (
        ngram_counts.select(
            "lang", "count", F.posexplode(suffixes).alias("length", "gram")
        )
        .groupBy("lang", "length", "gram")
        .agg(F.sum("count").alias("count"))
    )
    retained_nodes = _prune_rare_nodes(checkpoint_dataframe(nodes), max_nodes).toArrow()
    languages = sorted(retained_nodes["lang"].unique().to_pylist())
    trees = {
        language: _build_context_tree(
            retained_nodes.filter(pc.equal(retained_nodes["lang"], language)), order
        )
        for language in languages
    }
    common_ngrams = _most_frequent_ngrams(
        retained_nodes, order, READY_CODE_LENGTHS // max(len(trees), 1)
    )
    return LanguageModel(
        order,
        trees,
        common_ngrams,
        {language: gram_bits(tree, common_ngrams) for language, tree in trees.items()},
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows whose ``text`` is confidently identified as one of the model's languages, preserving all columns.

    A row is dropped if its language is undetermined, its score is below ``min_score``, or even the best-matching
    language needs more than ``max_bits_per_byte`` to encode it. Empty input gives an empty result.
    """
    prediction = model.predict(F.col("text"))
    return docs.where(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )
