"""Test target sizes against iterative reallocation, and Pareto samples against their inclusion probabilities."""

from __future__ import annotations

from collections import Counter
from itertools import cycle

import pandas as pd
import pytest
from pyspark.sql import functions as F

from deskscope.llm import jobs
from deskscope.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    cyclic_source_weights,
)
from tests.llm.corpus import create_documents_df, plain_words, table
from tests.support import assert_same_rows, collect_rows, read_table_rows


def _expected_target_sizes(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, word_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: word_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source, allocation in allocations.items()
                if allocation > 2 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source], word_budget = (
                2 * sizes[source],
                word_budget - 2 * sizes[source],
            )
            del weights[source]


def _assert_meets_targets(plan: list[dict], docs: list[dict]) -> None:
    doc_sizes = [
        (row.get("doc_id"), row["source"], len(plain_words(row["text"])))
        for row in docs
    ]
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in plan
    ) == Counter(doc_sizes)
    source_sizes = {
        source: sum(size for _, doc_source, size in doc_sizes if doc_source == source)
        for source in {row["source"] for row in docs}
    }
    for source, target in _expected_target_sizes(source_sizes).items():
        source_rows = [row for row in plan if row["source"] == source]
        assert all(
            row["source_size"] == source_sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row["copies"] <= 2 and row["taken"] == row["copies"] * row["size"]
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def _create_weights_df(spark, rows):
    return table(
        spark,
        [dict(zip(("source", "weight"), row)) for row in rows],
        "source string, weight int",
    )


def test_meets_targets_on_sample_documents(spark, sample_dir):
    _assert_meets_targets(
        collect_rows(jobs.source_mix(spark, sample_dir)),
        read_table_rows(sample_dir, "documents"),
    )


def test_handles_edge_case_rows_regardless_of_partitioning(spark, as_if_large):
    sources = ["b", "a", "B", "\U0001f600", "￮", "", None]
    rows = [
        {"doc_id": n, "source": sources[n % 7], "text": "w\x0b\xa0 " * (n % 7 * n % 41)}
        for n in range(300)
    ]
    rows += [{"doc_id": 7, "source": "a", "text": "same again"}] * 150 + [
        {"source": "b", "text": "no id"}
    ] * 3
    rows += [
        {"doc_id": 1, "source": "void", "text": None},
        {"doc_id": 2, "source": "book", "text": "w" * 3_000_000},
    ]
    docs = table(spark, rows)
    weights = cyclic_source_weights(docs, jobs.SOURCE_WEIGHTS)
    plan = collect_rows(plan_mix(docs, weights, jobs.TRAINING_MIX))
    _assert_meets_targets(plan, rows)
    assert_same_rows(
        collect_rows(plan_mix(docs.repartition(7), weights, jobs.TRAINING_MIX)), plan
    )

    mixed_df = mix_documents(docs, weights, jobs.TRAINING_MIX)
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    planned_copies = Counter(
        (row["doc_id"], row["source"]) for row in plan for _ in range(row["copies"])
    )
    assert (
        Counter(
            (row["doc_id"], row["source"]) for row in collect_rows(mixed_df.distinct())
        )
        == planned_copies
    )


@pytest.mark.parametrize(
    ("size_power", "shares"), [(1, [1 / 7, 2 / 7, 4 / 7]), (0, [3 / 7] * 3)]
)
def test_fixed_size_samples_match_inclusion_probabilities(spark, size_power, shares):
    text = F.repeat(F.lit("w "), F.pow(F.lit(2), F.col("id") % 3).cast("int"))
    docs = spark.range(21_000).select(
        F.col("id").alias("doc_id"), text.alias("text"), F.lit("s").alias("source")
    )
    mix = MixConfig(scale=1 + 3 / 7, size_power=size_power, fix_documents=True)
    plan = pd.DataFrame(
        collect_rows(plan_mix(docs, _create_weights_df(spark, [("s", 1)]), mix))
    )
    assert plan.copies.sum() == 21_000 + round(7000 * sum(shares))
    assert plan.groupby("size").probability.mean().tolist() == pytest.approx(shares)
    assert (plan.groupby("size").copies.mean() - 1).tolist() == pytest.approx(
        shares, abs=0.02
    )


@pytest.mark.parametrize(
    "mix",
    [
        MixConfig(scale=0.4),
        MixConfig(scale=1.7, max_epochs=2.5, size_power=0.5, fix_documents=True),
    ],
)
def test_output_copy_counts_match_plan(spark, mix):
    rows = [
        {
            "doc_id": n,
            "source": [None, "a", "b", "unlisted"][n % 4],
            "text": "w " * (n % 23),
        }
        for n in range(900)
    ]
    docs = table(spark, rows + rows[:40])
    weights = _create_weights_df(spark, [(None, 1), ("a", 2), ("b", 4)])
    planned_copies = Counter(
        row["doc_id"]
        for row in collect_rows(plan_mix(docs, weights, mix))
        for _ in range(row["copies"])
    )
    expected = [
        (doc_id, copy_no)
        for doc_id in sorted(planned_copies)
        for copy_no in range(1, planned_copies[doc_id] + 1)
    ]
    assert (
        sorted(
            (row["doc_id"], row["copy_no"])
            for row in collect_rows(mix_documents(docs, weights, mix))
        )
        == expected
    )


def test_excludes_sources_without_positive_weight(spark):
    docs = table(
        spark, [{"doc_id": 1, "source": source, "text": "w w"} for source in "abcd"]
    )
    plan = plan_mix(
        docs,
        _create_weights_df(
            spark, [("a", 1), ("a", 1), ("b", None), ("c", -1), ("z", 5)]
        ),
        MixConfig(max_epochs=3),
    )
    assert {row["source"]: row["copies"] for row in collect_rows(plan)} == {
        "a": 3,
        "b": 0,
        "c": 0,
        "d": 0,
    }


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert collect_rows(plan_mix(docs, cyclic_source_weights(docs, [1]))) == []
