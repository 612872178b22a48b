"""Test pigeonhole-based fuzzy matching against a dynamic programming edit distance reference."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings, strategies

from deskscope.llm import jobs
from deskscope.llm.decontamination import (
    ContaminationConfig,
    find_best_fuzzy_match,
    contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from tests.llm.corpus import create_documents_df, generate_text, table
from tests.support import (
    assert_keyed_rows,
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_table_rows,
)

QUESTION = "Which river runs through the old town of Examplia, and how long is it?"


def _create_benchmark_df(spark, items):
    return table(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id long, text string",
    )


def _reference_edit_distance(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        next_column = [0]
        for row, pattern_symbol in enumerate(pattern):
            next_column.append(
                min(
                    column[row] + (pattern_symbol != symbol),
                    column[row + 1] + 1,
                    next_column[row] + 1,
                )
            )
        column = next_column
        best = min(best, (next_column[-1], end))
    return best


def _apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["changed"], [words[index], "added"]]
        )
    return words


@settings(deadline=None, database=None, max_examples=300)
@given(
    strategies.lists(strategies.integers(0, 3), min_size=1, max_size=90),
    strategies.lists(strategies.integers(0, 4), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_fuzzy_match(pattern, text) == _reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_finds_exactly_the_items_within_max_edit_distance(spark, block_bytes):
    rng = Random(4)
    items = [
        generate_text(rng, length).split()
        for length in (4, 5, 9, 10, 14, 23, 40, 70, 130)
    ] + [["la", "la", "di"] * 6]
    texts = []
    for item in items * 15:
        edited_item = _apply_random_edits(rng, item, rng.randint(0, len(item) // 3))
        prefix = generate_text(rng, rng.randint(0, 9))
        suffix = generate_text(rng, 2 * rng.randint(0, 1))
        texts.append([*prefix.split(), *edited_item, *suffix.split()])
    expected = {}
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(items):
            distance, end = _reference_edit_distance(item, words)
            if distance <= len(item) // 5:
                expected[doc_id, item_id] = {
                    "item_words": len(item),
                    "distance": distance,
                    "end_word": end,
                }
    assert 60 < len(expected) < 140
    benchmark_df = _create_benchmark_df(spark, enumerate(map(" ".join, items)))
    matches_df = find_benchmark_matches(
        create_documents_df(spark, map(" ".join, texts)),
        benchmark_df,
        ContaminationConfig(block_bytes=block_bytes),
    )
    assert_keyed_rows(matches_df, ["doc_id", "item_id"], expected)


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        row["text"] for row in read_table_rows(sample_dir, "benchmark") if row["text"]
    ]
    docs = read_table_rows(sample_dir, "documents")
    exact_match_ids = {
        row["doc_id"]
        for row in docs
        if any(item in (row["text"] or "") for item in items)
    }
    report = collect_by_key(jobs.benchmark_contamination(spark, sample_dir), "doc_id")
    flagged_ids = {doc_id for doc_id, row in report.items() if row["contaminated"]}
    assert (
        len(report) == len(docs)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


def test_edge_case_documents_and_benchmark_items(spark, as_if_large):
    reformatted_text = QUESTION.upper().replace(" ", " -\n")
    long_text = f"{generate_text(Random(5), 400_000)} {QUESTION}"
    contaminated = [
        (1, reformatted_text),
        (2, long_text),
        (3, QUESTION),
        (3, QUESTION),
        (None, QUESTION * 2),
    ]
    clean = [
        (3, "yes"),
        (None, "yes it is"),
        (4, None),
        (5, ""),
        (6, QUESTION[:32]),
        (7, QUESTION[32:]),
    ]
    docs_df = table(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in contaminated + clean],
    )
    benchmark_df = _create_benchmark_df(
        spark,
        [
            (8, QUESTION),
            (7, QUESTION),
            (7, QUESTION),
            (1, None),
            (2, "?"),
            (None, "yes"),
        ],
    )
    columns = ("doc_id", "contaminated", "n_items", "item_id", "distance")
    expected = [(doc_id, True, 2, 7, int(doc_id is None)) for doc_id, _ in contaminated]
    expected += [(doc_id, False, 0, None, None) for doc_id, _ in clean]
    assert_same_rows(
        collect_rows(contamination_report(docs_df, benchmark_df)),
        [dict(zip(columns, row)) for row in expected],
    )
    assert_same_rows(
        collect_rows(drop_contaminated(docs_df, benchmark_df)),
        collect_rows(docs_df)[len(contaminated) :],
    )


def test_empty_tables(spark):
    assert (
        collect_rows(
            contamination_report(
                create_documents_df(spark, []),
                _create_benchmark_df(spark, [(1, QUESTION)]),
            )
        )
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [QUESTION]), _create_benchmark_df(spark, [])
        ).count()
        == 1
    )
