"""Test token counts against the SentencePiece library."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from deskscope.llm import jobs, token_counts
from deskscope.llm.sentencepiece_model import parse_vocabulary
from deskscope.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.corpus import create_documents_df, generate_text, table
from tests.support import assert_same_rows, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def counter(model_path) -> TokenCounter:
    return TokenCounter(parse_vocabulary(model_path.read_bytes()))


def _expected_token_counts(tokenizer, docs: list[dict], limit: int) -> list[dict]:
    doc_token_counts = [
        (row["doc_id"], row["text"] or "", len(tokenizer.encode(row["text"] or "")))
        for row in docs
    ]
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
        }
        for doc_id, text, n_tokens in doc_token_counts
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"ab": 0, "bc": 1, "cd": 2, "abcd": 3}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=strategies.lists(
        strategies.text() | strategies.text(" ▁\n\tthe.-=é"), min_size=1, max_size=5
    )
)
def test_matches_sentencepiece_on_arbitrary_text(library, counter, texts):
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(ids) for ids in library.encode(texts)
    ]


def test_matches_sentencepiece_under_cache_eviction(library, counter, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_SEGMENTS", 50)
    rng = Random(7)
    pieces = list(counter.vocabulary.ranks)
    texts = ["".join(rng.choices(pieces, k=30)) for _ in range(1000)]
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(ids) for ids in library.encode(texts)
    ]
    assert len(counter) <= 50


def test_matches_sentencepiece_on_sample_documents(spark, sample_dir, library):
    expected = _expected_token_counts(
        library, read_table_rows(sample_dir, "documents"), 4096
    )
    assert_same_rows(collect_rows(jobs.token_counts(spark, sample_dir)), expected)


def test_matches_sentencepiece_on_edge_case_rows(spark, library, model_path):
    texts = [
        None,
        "",
        " ",
        "a b c",
        "a b c",
        "a b c d",
        "<s>x</s><unk><0x41>",
        "🦩\0",
        " " * 1000,
        "ab" * 50_000,
    ]
    docs = [
        {"doc_id": len(text or "") or None, "text": text}
        for text in [*texts, generate_text(Random(8), 350_000, "de")]
    ]
    assert_same_rows(
        collect_rows(count_tokens(table(spark, docs), model_path, limit=3)),
        _expected_token_counts(library, docs, 3),
    )
    assert collect_rows(count_tokens(create_documents_df(spark, []), model_path)) == []


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="byte-pair merging"):
        parse_vocabulary(b"\x12\x02\x18\x01")
