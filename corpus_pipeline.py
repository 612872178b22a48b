"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages but the last preserve their input columns, including any extra ones. No stage
truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.llm.decontamination import drop_contaminated
from deskscope.llm.jobs import SOURCE_WEIGHTS, TRAINING_MIX
from deskscope.llm.language_id import (
    filter_by_language_confidence,
    train_language_model,
)
from deskscope.llm.line_dedup import clean_and_filter_documents
from deskscope.llm.mixing import mix_documents, cyclic_source_weights
from deskscope.llm.near_dedup import LshForestConfig, drop_near_duplicates
from deskscope.llm.tables import read_corpus_table
from deskscope.session import new_checkpoint_path
from deskscope.sources.files import HadoopFileSystem

# Minimum length at which a text duplicated in full across many sources is treated as an article, not boilerplate.
ARTICLE_CHARS = 200


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and keep the texts it classifies with high confidence.

    Null texts and texts with no letters are dropped, as are all rows if no document has a ``lang``. A document does
    not need a label or id to be kept, and duplicate rows are kept or dropped together.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources and recompute ``n_chars``.

    A document that would become blank is dropped if it is short. Otherwise it is treated as a syndicated article and
    left intact so that the next stage keeps one copy. Null counts as one source. Null texts and duplicate rows are kept.
    """
    cleaned_df = clean_and_filter_documents(
        docs, F.col("source"), article_chars=ARTICLE_CHARS
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row with the smallest id.

    Documents with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, LshForestConfig(shingle_words=5, min_percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to meet each source's target, numbering the copies in ``copy_no``.

    Null is treated as a regular source, duplicate rows count separately, and documents with no words are excluded.
    """
    return mix_documents(
        docs, cyclic_source_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed to shared storage as Parquet and deleted once the next checkpoint is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint_dir = new_checkpoint_path(spark)
    previous_path = None
    for name, stage in STAGES:
        output_path = f"{checkpoint_dir}/{name}"
        stage(spark, docs, sf_dir).write.parquet(output_path)
        if previous_path:
            HadoopFileSystem(spark).remove_folder(previous_path)
        docs = spark.read.parquet(output_path)
        previous_path = output_path
    return docs
