"""Apply results computed on narrow rows back to the documents, shuffling as little text as possible."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "row_key"

# The Bloom filter uses a fixed number of 64-bit slots regardless of the key count, which caps its broadcast size.
BLOOM_FILTER_SLOTS = 1 << 20


def row_key(*extra_columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``text`` and ``extra_columns``."""
    return F.struct(
        F.col("doc_id"), F.xxhash64("text", *extra_columns).alias("content")
    )


def _bloom_slot_and_mask(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return F.pmod(key_hash, F.lit(BLOOM_FILTER_SLOTS)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), bit_masks
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and rows whose key definitely isn't.

    ``keys_df`` has a single column of the same type as ``key``. The first result contains every matching row plus some
    false positives, which increase beyond ten million keys, so it must be followed by an exact join. Null keys never
    match.
    """
    slot, mask = _bloom_slot_and_mask(keys_df[0])
    bloom_df = keys_df.groupBy(slot.alias("slot")).agg(F.bit_or(mask).alias("bits"))
    slot, mask = _bloom_slot_and_mask(key)
    might_contain = (
        (slot == bloom_df["slot"])
        & (bloom_df["bits"].bitwiseAND(mask) == mask)
        & key.isNotNull()
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi"), df.join(
        F.broadcast(bloom_df), might_contain, "left_anti"
    )


def drop_rows_by_key(
    df: DataFrame, key: Column, excluded_keys_df: DataFrame
) -> DataFrame:
    """Drop rows whose key appears in the single-column ``excluded_keys_df``, preserving all columns."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, key, excluded_keys_df)
    lookup_df = excluded_keys_df.select(excluded_keys_df[0].alias("unwanted_key"))
    return unmatched_df.union(
        candidates_df.join(lookup_df, key == lookup_df["unwanted_key"], "left_anti")
    )


def join_document_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df`` on ``row_key``, returning each row's ``doc_id`` and result columns (null if unmatched)."""
    return (
        docs_df.select("doc_id", row_key().alias(ROW_KEY))
        .join(results_df, ROW_KEY, "left")
        .drop(ROW_KEY)
    )
