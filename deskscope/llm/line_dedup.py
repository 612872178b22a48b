"""Boilerplate removal: drop lines that occur on many different sites.

Raw line frequency is a weak signal, since one site may repeat its own content. Menus, banners and legal notices
are identified by their distinct site count instead. That count is estimated with a HyperLogLog sketch per line
hash, so even a line that is on every site costs a kilobyte per task. Only lines whose estimate is close to the
threshold are counted exactly. Everything runs in Spark's built-in functions.

Lines are split on line feeds and compared by a 64-bit hash after trimming spaces, tabs and carriage returns.
Blank lines are never boilerplate. All rows with a null site count as one site.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.numeric import zero_if_null
from deskscope.llm.common.rows import ROW_KEY, row_key, split_by_bloom_filter
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.session import checkpoint_dataframe

MIN_SITES = 10
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold are verified with an exact count.
MARGIN_STD_ERRORS = 6


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    content = F.btrim(line, F.lit(" \t\r"))
    return F.when(content != "", F.xxhash64(content))


def line_occurrences(docs: DataFrame, site: Column) -> DataFrame:
    """Return ``row_key``, ``site_hash``, ``line_no`` (zero-based) and ``line_hash`` for every non-blank line."""
    hashed = docs.select(
        row_key().alias(ROW_KEY),
        F.xxhash64(site).alias("site_hash"),
        F.transform(_split_lines(F.col("text")), _line_hash).alias("line_hashes"),
    )
    lines = checkpoint_dataframe(hashed).select(
        ROW_KEY, "site_hash", F.posexplode("line_hashes").alias("line_no", "line_hash")
    )
    return lines.filter(F.col("line_hash").isNotNull())


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line_hash``, ``n_sites`` and ``is_exact`` for each line found on at least ``min_sites`` sites."""
    margin = min_sites * MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    n_sites = F.col("n_sites")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site_hash", sketch_bits))
    candidates = checkpoint_dataframe(
        occurrences.groupBy("line_hash")
        .agg(estimate.alias("n_sites"))
        .filter(n_sites >= min_sites - margin)
    )
    above_margin = candidates.filter(n_sites > min_sites + margin)
    borderline = candidates.filter(n_sites <= min_sites + margin).select("line_hash")
    borderline_occurrences, _ = split_by_bloom_filter(
        occurrences.select("line_hash", "site_hash"), F.col("line_hash"), borderline
    )
    exact_counts = (
        borderline_occurrences.distinct()
        .groupBy("line_hash")
        .agg(F.count("*").alias("n_sites"))
        .filter(n_sites >= min_sites)
        .join(borderline, "line_hash", "left_semi")
    )
    return above_margin.withColumn("is_exact", F.lit(False)).union(
        exact_counts.withColumn("is_exact", F.lit(True))
    )


def _positions_to_mask(positions: Column) -> Column:
    """Build an array that is true at ``positions`` (sorted ascending) and null in between."""

    def build_segment(position: Column, previous: Column) -> Column:
        return F.array_append(
            F.array_repeat(F.lit(None).cast("boolean"), position - previous - 1), True
        )

    return F.flatten(
        F.array_compact(
            F.zip_with(positions, F.array_prepend(positions, -1), build_segment)
        )
    )


def _clean_documents(docs: DataFrame, site: Column, min_sites: int) -> DataFrame:
    """Return each original ``row`` as a struct, with its cleaned ``text`` and a ``lines_removed`` count."""
    occurrences = line_occurrences(docs, site)
    boilerplate = checkpoint_dataframe(
        find_boilerplate_lines(occurrences, min_sites).select("line_hash")
    )
    candidates, _ = split_by_bloom_filter(occurrences, F.col("line_hash"), boilerplate)
    removals = checkpoint_dataframe(
        broadcast_or_salted_join(candidates, boilerplate, ["line_hash"], [ROW_KEY])
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_set("line_no")).alias("line_nos"))
        .select(
            ROW_KEY,
            F.array_size("line_nos").alias("lines_removed"),
            _positions_to_mask(F.col("line_nos")).alias("flags"),
        )
    )
    candidate_docs, unaffected_docs = split_by_bloom_filter(
        docs, row_key(), removals.select(ROW_KEY)
    )
    row = F.struct("*").alias("row")
    retained_lines = F.zip_with(
        _split_lines(F.col("row.text")),
        F.coalesce("flags", F.array()),
        lambda line, flag: F.when(flag.isNull(), line),
    )
    cleaned_docs = (
        candidate_docs.select(row_key().alias(ROW_KEY), row)
        .join(removals, ROW_KEY, "left")
        .select(
            "row",
            F.array_join(retained_lines, "\n").alias("text"),
            zero_if_null("lines_removed").alias("lines_removed"),
        )
    )
    return cleaned_docs.union(unaffected_docs.select(row, "text", F.lit(0)))


def strip_boilerplate(
    docs: DataFrame, site: Column, min_sites: int = MIN_SITES
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites; return ``doc_id``, ``text`` and ``lines_removed`` per row.

    Every occurrence of such a line is removed and all other lines are preserved exactly, in texts of any length.
    Null text stays null, and text that is all boilerplate becomes empty. Duplicate rows do not increase site counts.
    They are cleaned like any other row, as are rows with a null or shared id. Other columns are ignored, and empty
    input returns an empty result.
    """
    projected = docs.select("doc_id", F.col("text").cast("string"), site.alias("site"))
    return _clean_documents(projected, F.col("site"), min_sites).select(
        "row.doc_id", "text", "lines_removed"
    )


def clean_and_filter_documents(
    docs: DataFrame,
    site: Column,
    min_sites: int = MIN_SITES,
    article_chars: int | None = None,
) -> DataFrame:
    """Remove boilerplate from ``text`` and drop rows that become blank as a result, preserving all columns.

    An article syndicated in full across many sites looks like pure boilerplate, so cleaning removes every copy. If
    ``article_chars`` is set, such texts of at least that length are left unchanged, so that document deduplication
    can keep one.
    """
    has_content = (F.col("lines_removed") == 0) | (
        F.btrim("text", F.lit(" \t\r\n")) != ""
    )
    is_article = (
        F.lit(False) if article_chars is None else F.length("row.text") >= article_chars
    )
    text = F.when(has_content, F.col("text")).otherwise(F.col("row.text"))
    retained_docs = _clean_documents(docs, site, min_sites).filter(
        has_content | is_article
    )
    return retained_docs.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")
