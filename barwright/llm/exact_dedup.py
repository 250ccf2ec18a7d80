"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from barwright.llm.rows import (
    select_with_row_hash,
    filter_duplicate_keys,
    join_few,
    with_bloom_filter_flag,
    materialize_with_row_ids,
    replicate_rows,
    with_representatives,
)
from barwright.llm.text import WHITESPACE
from barwright.plans.scratch import materialize

PREFIX_BYTES = 256


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing whitespace. Null becomes an empty string."""
    filled = coalesce(text.cast("string"), lit(""))
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, filled)


def find_exact_duplicates(
    docs: DataFrame, *extra_cols: Column, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Group documents whose texts are equal ignoring whitespace, and keep one per group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``row_hash``, followed by ``extra_cols`` evaluated on ``docs``. The row with the most code
    points is kept, with ties broken by smallest id (nulls last). Null, empty and whitespace-only
    texts are equal, and very long texts are compared in full. Duplicate rows all count, and exactly
    one of them is kept. Other columns only break ties between rows with the same id. Empty input
    gives an empty result.

    The first pass records each text's length and a hash of its first ``prefix_bytes``. A text with
    a unique length, or a unique length and prefix, has no duplicates. The second pass selects the
    remaining candidates by id and size and computes the SHA-256 of only those. No text is shuffled.
    """
    content = remove_whitespace(col("text")).cast("binary")
    lookup_key = xxhash64("doc_id", octet_length(col("text").cast("string"))).alias(
        "handle"
    )
    extras = struct(lit(0).alias("_"), *extra_cols).alias("carried")
    signatures = materialize_with_row_ids(
        select_with_row_hash(
            docs, lookup_key, extras, content.alias("content")
        ).selectExpr(
            *("doc_id", "row_hash", "handle", "carried"),
            "coalesce(length(text), 0) as code_points",
            "length(content) as length",
            f"xxhash64(length(content), substring(content, 1, {prefix_bytes})) as prefix",
        )
    )
    same_length = filter_duplicate_keys(
        signatures.select("handle", "length", "prefix"), "length"
    )
    same_prefix = filter_duplicate_keys(materialize(same_length), "prefix")

    records = docs.select(lookup_key, struct("*").alias("record"))
    candidates = (
        with_bloom_filter_flag(records, same_prefix, "handle")
        .where("sifted")
        .select("record.*")
    )
    join_key = struct("doc_id", "row_hash").alias("key")
    hashed = select_with_row_hash(candidates).select(
        join_key, unhex(sha2(content, 256)).alias("digest")
    )
    rows = signatures.drop("handle", "length", "prefix").select("*", join_key)
    digests = materialize(
        join_few(rows, materialize(hashed.distinct()), "key").drop("key")
    )
    longest_first = (-col("code_points")).alias("shortness")
    return (
        with_representatives(digests, "digest", longest_first)
        .select("doc_id", "keep_id", "group_size", "kept", "row_hash", "carried.*")
        .drop("_")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    return replicate_rows(docs, find_exact_duplicates(docs), col("kept"))
