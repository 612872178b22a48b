"""Test boilerplate removal against exact distinct site counts per line."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from deskscope.llm.line_dedup import (
    find_boilerplate_lines,
    line_occurrences,
    strip_boilerplate,
    clean_and_filter_documents,
)
from tests.llm.corpus import create_documents_df, generate_text, table
from tests.support import assert_same_rows, get_query_plan, collect_rows


def test_counts_are_exact_near_threshold_with_low_precision_sketch(spark, as_if_large):
    site_counts = [5, *range(290, 311), 3000]
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.explode(F.lit(site_counts)).alias("sites")
    )
    docs = docs.filter(F.col("doc_id") < F.col("sites")).withColumn(
        "text", F.col("sites").cast("string")
    )
    boilerplate_df = find_boilerplate_lines(
        line_occurrences(docs, F.struct("doc_id", "sites")),
        min_sites=300,
        sketch_bits=7,
    )
    rows = collect_rows(
        boilerplate_df.join(
            docs.select(F.xxhash64("text").alias("line_hash"), "sites").distinct(),
            "line_hash",
        )
    )
    assert sorted((row["sites"], row["is_exact"]) for row in rows) == [
        (n, n < 3000) for n in site_counts if n >= 300
    ]
    assert all(row["n_sites"] == row["sites"] for row in rows if row["is_exact"])


def test_strips_boilerplate_from_edge_case_rows(spark, as_if_large):
    content_lines = [generate_text(Random(seed), 5) for seed in range(60_000)]
    cases = [
        (1, "a", "Menu\nown one\n\n Menu\r\nrare", "own one\n\nrare", 2),
        (2, "b", "menu\n\tMenu\n", "menu\n", 1),
        (2, "b", "menu\n\tMenu\n", "menu\n", 1),
        (2, "b", "rare\nown two", "rare\nown two", 0),
        (None, None, "Menu\n \nMenu", " ", 2),
        (None, None, "Menu", "", 1),
        (
            3,
            "a",
            "\nMenu\n".join(content_lines),
            "\n".join(content_lines),
            len(content_lines) - 1,
        ),
        (4, "c", None, None, 0),
        (5, "c", "", "", 0),
        *[
            (doc_id, "c", "footer of one site\n", "footer of one site\n", 0)
            for doc_id in range(6, 12)
        ],
    ]
    docs = table(
        spark,
        [
            {"doc_id": doc_id, "source": source, "text": text}
            for doc_id, source, text, *_ in cases
        ],
    )
    stripped_df = strip_boilerplate(docs, F.col("source"), min_sites=3)
    assert "Python" not in get_query_plan(
        stripped_df
    ) and "Arrow" not in get_query_plan(stripped_df)
    assert_same_rows(
        collect_rows(stripped_df),
        [
            {"doc_id": case[0], "text": case[3], "lines_removed": case[4]}
            for case in cases
        ],
    )
    retained_rows = [
        {"doc_id": doc_id, "source": source, "text": text}
        for doc_id, source, _, text, _ in cases
        if doc_id
    ]
    assert_same_rows(
        collect_rows(clean_and_filter_documents(docs, F.col("source"), min_sites=3)),
        collect_rows(table(spark, retained_rows)),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(strip_boilerplate(create_documents_df(spark, []), F.col("source")))
        == []
    )
