"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskscope.session import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": ["th", "the", "ing", "er", "an", "on", "wh", "st", "ly", "ou", "ed", "sh"],
    "de": ["sch", "ein", "ung", "ü", "keit", "ver", "tz", "ach", "ge", "ß", "pf", "en"],
    "fr": ["eau", "é", "que", "oi", "è", "ment", "aux", "le", "ç", "ier", "ai", "on"],
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key slot bits count place size target taken copies weight rank tile left right node parent fingerprint "
    "signature component_id kept n_links lines removed line_hash site score lang_pred digest payload original host "
    "path token rule verdict item_id distance n_tokens space block unwanted_key _key _salt"
).split()


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in the text with random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def table(spark, rows: Iterable[Mapping], schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that collide with operator column names."""
    return with_conflicting_columns(
        create_literal_df(spark, list(rows), schema).coalesce(3)
    )


def create_documents_df(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return table(
        spark, ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts))
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
