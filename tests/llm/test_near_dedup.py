"""Test LSH forest deduplication against brute-force pairwise Jaccard similarity of shingle sets."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from deskscope.llm import jobs
from deskscope.llm.near_dedup import (
    LshForestConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    create_documents_df,
    plain_words,
    generate_text,
    replace_random_words,
    reference_connected_components,
    table,
)
from tests.support import (
    assert_keyed_rows,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)


def _brute_force_dedup(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, dict]:
    shingles = {}
    for doc_id, words in zip(texts, map(plain_words, texts.values())):
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + bool(words))
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    return {
        doc_id: {
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in reference_connected_components(texts, edges).items()
    }


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert_keyed_rows(
        jobs.near_duplicates(spark, sample_dir),
        ["doc_id"],
        _brute_force_dedup(texts, 4),
    )


def test_matches_brute_force_on_dense_clusters_near_threshold(
    spark, as_if_large, tiny_batches
):
    rng = Random(2)
    template = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    variants = [
        replace_random_words(rng, template, rng.randint(0, 4)) for _ in range(200)
    ]
    prefixed_texts = [
        f"{shared_prefix} {generate_text(rng, rng.randint(8, 16))}" for _ in range(100)
    ]
    texts = [
        *edit_chain,
        *variants,
        *prefixed_texts,
        *[
            replace_random_words(rng, text, 2)
            for text in variants[:60] + prefixed_texts[:30]
        ],
    ]
    rng.shuffle(texts)
    expected = _brute_force_dedup(dict(enumerate(texts)), 5)
    assert 50 < sum(row["kept"] for row in expected.values()) < 250
    assert_keyed_rows(
        near_duplicate_groups(
            create_documents_df(spark, texts), LshForestConfig(shard_weight=24)
        ),
        ["doc_id"],
        expected,
    )


def test_handles_short_empty_long_and_borderline_texts(spark):
    rng = Random(3)
    long_text = generate_text(rng, 400_000)
    words = [f"w{number}" for number in range(14)]
    texts = [
        None,
        "",
        " \n",
        "",
        "One two",
        "one\tTWO ",
        "two one",
        "É a",
        "é a",
        "a a a a a a",
        "a a a a a",
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        f"{long_text[:200_000]} {generate_text(rng, 100_000)}",
    ]
    texts += [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    expected = _brute_force_dedup(dict(enumerate(texts)), 5)
    assert [expected[doc_id]["component_id"] for doc_id in range(11, 17)] == [
        11,
        11,
        13,
        14,
        14,
        16,
    ]
    assert_keyed_rows(
        near_duplicate_groups(create_documents_df(spark, texts)), ["doc_id"], expected
    )


def test_keeps_one_row_per_group_and_all_null_id_rows(spark):
    input_rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "c d"),
        (3, "c d"),
        (4, "z"),
        (4, None),
        (4, "y"),
        (5, None),
    ]
    docs = table(
        spark,
        [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in [*input_rows, (None, "a b"), (None, "a b")]
        ],
    )
    retained_rows = [(1, "a b"), (4, "y"), (5, None), (None, "a b"), (None, "a b")]
    expected = table(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in retained_rows]
    )
    assert_same_rows(collect_rows(drop_near_duplicates(docs)), collect_rows(expected))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(near_duplicate_groups(create_documents_df(spark, []))) == []


def test_rejects_forest_depth_exceeding_key_length():
    with pytest.raises(ValueError, match="forest"):
        LshForestConfig(least_depth=9)
