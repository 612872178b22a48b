"""Tests for the shared utilities: tokenization, Bloom filtering, tiling and connected components."""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement, pairwise, product
from random import Random

import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from deskscope.llm.common.batches import text_chunks
from deskscope.llm.common.components import EDGE_SCHEMA, connected_components
from deskscope.llm.common.rows import drop_rows_by_key, split_by_bloom_filter
from deskscope.llm.common.tiles import map_tiles, replicate_to_tiles
from deskscope.llm.common.words import TokenizedTexts, bare_words, plain_words
from deskscope.session import create_literal_df
from tests.llm import corpus
from tests.support import collect_rows


def _decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [tokens[start:end] for start, end in pairwise(tokenized.bounds)]


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.none()
        | strategies.text("aZÉ \t\n\v\f\r\x1c\x85\xa0\0", max_size=12),
        max_size=9,
    )
)
def test_chunked_tokenization_matches_reference(texts):
    chunks = text_chunks(pa.array(texts, pa.string()), chunk_bytes=16)
    assert [
        words for chunk in chunks for words in _decode_words(plain_words(chunk))
    ] == list(map(corpus.plain_words, texts))


def test_bare_words_normalizes_case_punctuation_and_width():
    texts = pa.array(["It's  ÉTÉ -- ﬁne\xa0(ＯＫ)!", "...", "日本語 ok"])
    assert _decode_words(bare_words(texts)) == [
        ["its", "e\u0301te\u0301", "fine", "ok"],
        [],
        ["日", "本", "語", "ok"],
    ]


def test_bloom_filter_split_preserves_rows_with_few_false_positives(spark):
    numbers_df = corpus.with_conflicting_columns(
        spark.range(20_000).select(F.nullif("id", F.lit(1)).alias("id"))
    )
    keys_df = spark.range(0, 20_000, 10)
    candidate_ids, unmatched_ids = (
        {row["id"] for row in collect_rows(split_df.select("id"))}
        for split_df in split_by_bloom_filter(numbers_df, F.col("id"), keys_df)
    )
    assert set(range(0, 20_000, 10)) <= candidate_ids and len(candidate_ids) < 2_020
    assert (
        None in unmatched_ids
        and len(candidate_ids) + len(unmatched_ids)
        == len(candidate_ids | unmatched_ids)
        == 20_000
    )
    assert drop_rows_by_key(numbers_df, F.col("id"), keys_df).count() == 18_000


def test_each_pair_appears_in_exactly_one_tile(spark, tiny_batches):
    def generate_pairs(tile: pa.RecordBatch) -> pa.RecordBatch:
        left_ids, right_ids = (
            tile["id"].filter(tile[side]).to_pylist() for side in ("left", "right")
        )
        pair_keys = {
            100 * min(pair) + max(pair) for pair in product(left_ids, right_ids)
        }
        return pa.record_batch({"pair": pa.array(pair_keys, pa.int64())})

    pairs_df = map_tiles(
        replicate_to_tiles(spark.range(60), F.col("id") % 4, F.lit(4)),
        ["tile"],
        generate_pairs,
        "pair long",
    )
    expected = [
        100 * low + high for low, high in combinations_with_replacement(range(60), 2)
    ]
    assert Counter(row["pair"] for row in collect_rows(pairs_df)) == Counter(expected)


def test_connected_components_of_chains_stars_and_self_loops(spark, as_if_large):
    rng = Random(1)
    edges = [
        *pairwise(rng.sample(range(-50, 250), 300)),
        *pairwise(range(300, 400)),
        *[(999, leaf) for leaf in range(500, 600)],
        *[(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)],
        (950, 950),
    ]
    edges_df = create_literal_df(
        spark,
        [{"node": node, "parent": parent} for node, parent in edges * 2],
        EDGE_SCHEMA,
    )
    roots = corpus.reference_connected_components(range(-50, 1000), edges)
    actual = sorted(
        (row["node"], row["component_id"])
        for row in collect_rows(connected_components(edges_df))
    )
    assert actual == [(node, root) for node, root in roots.items() if node != root]
