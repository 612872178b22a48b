"""Corpus job entry points. Each takes ``(spark, data_dir)`` and processes a full table with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.llm.archives.reader import read_index, read_records
from deskscope.llm.archives.writer import write_archives
from deskscope.llm.common.rows import ROW_KEY
from deskscope.llm.decontamination import contamination_report
from deskscope.llm.embedding_dedup import SubspaceJoinConfig, near_duplicate_vectors
from deskscope.llm.language_id import train_language_model
from deskscope.llm.license_catalog import built_in_catalog, read_catalog
from deskscope.llm.license_scan import license_report
from deskscope.llm.line_dedup import MIN_SITES, strip_boilerplate
from deskscope.llm.mixing import MixConfig, plan_mix, cyclic_source_weights
from deskscope.llm.near_dedup import LshForestConfig, near_duplicate_groups
from deskscope.llm.tables import read_corpus_table
from deskscope.llm.token_counts import count_tokens
from deskscope.llm.url_filters import RULE_SCHEMA, apply_url_rules
from deskscope.session import new_checkpoint_path, create_literal_df

TOKENIZER_FILE = "piece_bpe_32k.model"

# Default allow and block rules for crawled URLs.
URL_RULES = (
    {"action": "allow", "host": "com", "path": "/"},
    {"action": "block", "host": "example.com", "path": "/en/"},
    {"action": "allow", "host": "www.example.com", "path": "/en/"},
    {"action": "block", "host": "net", "path": "/es/"},
    {"action": "block", "host": "net", "path": "/fr/"},
)

# Training mix settings. Weights are assigned to sources round-robin.
TRAINING_MIX = MixConfig(scale=1.5, max_epochs=2)
SOURCE_WEIGHTS = (3, 1, 2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing up to 20% of its words to differ."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return contamination_report(documents, benchmark)


def document_licenses(
    spark: SparkSession, data_dir: str, license_dir: str | None = None
) -> DataFrame:
    """Detect license texts and notices in each document using the built-in catalog and any files in ``license_dir``."""
    catalog = built_in_catalog(spark)
    if license_dir:
        catalog = catalog.union(read_catalog(spark, license_dir))
    return license_report(read_corpus_table(spark, data_dir, "documents"), catalog)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    prediction = train_language_model(documents.filter(~held_out)).predict(
        F.col("text")
    )
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages to ``archive_dir`` (default: a new checkpoint path) and read back each record's metadata."""
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir or new_checkpoint_path(spark),
    )
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    records = read_records(read_index(archives))
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count tokens per document, using the tokenizer model in ``$TOKENIZER_DIR`` by default."""
    model = model_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), model, limit)


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), SubspaceJoinConfig(min_cosine)
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_csv: str | None = None
) -> DataFrame:
    """Allow or block each page using the default URL rules or a CSV file with action, host and path columns."""
    if rules_csv:
        rules = spark.read.csv(rules_csv, RULE_SCHEMA, header=True)
    else:
        rules = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Group the documents that share at least 80% of their word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), LshForestConfig(shingle_words)
    )


def boilerplate_removal(
    spark: SparkSession, data_dir: str, min_sites: int = MIN_SITES
) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document."""
    return strip_boilerplate(
        read_corpus_table(spark, data_dir, "documents"), F.col("source"), min_sites
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words of each document go into the training mix."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(
        documents, cyclic_source_weights(documents, SOURCE_WEIGHTS), TRAINING_MIX
    ).drop(ROW_KEY)
