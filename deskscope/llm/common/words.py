"""Tokenize a chunk of texts into words, dictionary-encoded with a per-chunk vocabulary."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deskscope.llm.common.batches import arrow_to_numpy

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# These scripts are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order. Hashes are stable across chunks."""
        vocabulary_bytes = arrow_to_numpy(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )[self.codes]


def _drop_empty_words(
    word_lists: pa.Array, codes: pa.Array, vocabulary: pa.Array
) -> TokenizedTexts:
    is_non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes.to_numpy()]
    non_empty_cumsum = np.concatenate([[0], np.cumsum(is_non_empty)])
    return TokenizedTexts(
        codes.to_numpy()[is_non_empty],
        vocabulary,
        non_empty_cumsum[word_lists.offsets.to_numpy()],
    )


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace and lowercase A-Z, with no other normalization."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    return _drop_empty_words(word_lists, encoded.indices, encoded.dictionary)


def bare_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on Unicode whitespace, normalize to NFKD, lowercase, and strip punctuation and symbols."""
    word_lists = pc.utf8_split_whitespace(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )
    encoded = word_lists.flatten().dictionary_encode()
    normalized = pc.utf8_lower(pc.utf8_normalize(encoded.dictionary, "NFKD"))
    return _drop_empty_words(
        word_lists,
        encoded.indices,
        pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", ""),
    )


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``ngram_size`` words, indexed by start position."""
    ngram_count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:ngram_count].copy()
    for offset in range(1, ngram_size):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + ngram_count]
    return hashes
