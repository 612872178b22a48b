"""Test that each pipeline stage removes exactly the bad documents injected for that stage."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from deskscope.session import create_literal_df
from tests.llm.corpus import SYLLABLES, generate_text, replace_random_words, table
from tests.support import collect_rows

RANDOM = Random(11)
BANNER = generate_text(RANDOM, 8)
ITEM = generate_text(RANDOM, 30)
ARTICLE = generate_text(RANDOM, 300)

CLEAN_DOCS = [
    {
        "doc_id": doc_id,
        "lang": lang,
        "source": f"site{doc_id % 12}",
        "text": generate_text(RANDOM, 80, lang),
    }
    for doc_id, lang in enumerate([*SYLLABLES] * 12)
] + [
    {"doc_id": 50, "lang": "en", "source": "site0", "text": ARTICLE},
    {
        "doc_id": 51,
        "lang": "de",
        "source": "site1",
        "text": generate_text(RANDOM, 300_000, "de"),
    },
    {"doc_id": None, "lang": None, "source": None, "text": generate_text(RANDOM, 80)},
]
BAD_DOCS_BY_STAGE = {
    "language_id": [
        {"doc_id": 100, "text": None},
        {"doc_id": 101, "text": ""},
        {"doc_id": 102, "text": "404 - 1"},
    ],
    "line_dedup": [{"doc_id": 110, "text": BANNER}],
    "near_dedup": [
        CLEAN_DOCS[0],
        {"doc_id": 120, "text": ARTICLE},
        {"doc_id": 121, "text": replace_random_words(RANDOM, ARTICLE, 3)},
    ],
    "decontamination": [
        {
            "doc_id": 130,
            "text": f"{generate_text(RANDOM, 200)} {replace_random_words(RANDOM, ITEM, 4)}",
        }
    ],
}


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    benchmark = create_literal_df(
        spark, [{"item_id": 1, "text": ITEM}], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_bad_documents(spark, corpus_dir):
    rows_with_banner = [
        {**row, "text": f"{BANNER}\n{row['text']}"} for row in CLEAN_DOCS
    ]
    docs = table(
        spark,
        rows_with_banner
        + [row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs],
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        input_df, docs = docs, spark.read.parquet(f"{corpus_dir}/{name}")
        before, after = (
            Counter(row["doc_id"] for row in collect_rows(df.select("doc_id")))
            for df in (input_df, docs)
        )
        assert docs.dtypes == input_df.dtypes
        assert before == after + Counter(
            row["doc_id"] for row in BAD_DOCS_BY_STAGE[name]
        )
    texts = {row["doc_id"]: row["text"] for row in CLEAN_DOCS}
    assert all(
        row["text"] == texts[row["doc_id"]] and row["n_chars"] == len(row["text"])
        for row in collect_rows(docs)
    )
    copies = Counter(
        row["doc_id"] for row in collect_rows(mix_stage(spark, docs, corpus_dir))
    )
    assert (
        copies.keys() == texts.keys()
        and set(copies.values()) <= {1, 2}
        and copies[None] == 2
    )


def test_keeps_one_copy_of_article_duplicated_across_all_sources(spark, corpus_dir):
    rows = [(doc_id, ARTICLE if doc_id < 12 else BANNER) for doc_id in range(24)]
    docs = table(
        spark,
        [
            {"doc_id": doc_id, "source": f"site{doc_id % 12}", "text": text}
            for doc_id, text in rows
        ],
    )
    corpus_pipeline.remove_boilerplate(spark, docs, corpus_dir).write.parquet(
        f"{corpus_dir}/cleaned"
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, spark.read.parquet(f"{corpus_dir}/cleaned"), corpus_dir
    )
    assert collect_rows(deduplicated_df.select("doc_id", "text")) == [
        {"doc_id": 0, "text": ARTICLE}
    ]


def test_empty_corpus_returns_no_rows(spark, corpus_dir):
    table(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    assert collect_rows(corpus_pipeline.run_pipeline(spark, corpus_dir)) == []
