"""Quality filtering: fixed length and repetition thresholds, then robust outlier detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    sqrt,
    zeroifnull,
)

from barwright.llm.robust_covariance import (
    McdConfig,
    chi_squared_quantile,
    fit_robust_covariance,
    squared_distance,
)
from barwright.llm.text import (
    Lists,
    TextBlock,
    build_byte_table,
    mix64,
    apply_text_udf,
    concat_ranges,
    shingles,
)
from barwright.plans.joins import lookup_join
from barwright.plans.scratch import materialize

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Feature expressions, transformed to be roughly symmetric, each with a fallback standard deviation
# for peer groups with no variance. Most prose has no symbols or repeats, so a singular covariance
# would flag a single occurrence. If the peers have none, a document becomes an outlier at 41%
# duplicate lines or 30% repeated words.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.12,
    "asin(sqrt(n_repeat_words / n_words))": 0.1,
}

_SYMBOL_TABLE = build_byte_table(SYMBOLS)
_LINE_FEED_TABLE = build_byte_table(b"\n")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base quality checks and for outlier detection.

    A document fails if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated windows. Any other document is an outlier if its
    tail probability under a normal distribution is below ``tail``. A source with fewer than
    ``min_peers`` passing documents in a language is compared with the whole language. A language
    below that threshold falls back to the whole corpus, regardless of its size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-6
    min_peers: int = 20
    search: McdConfig = McdConfig()


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the base quality checks and detect outliers by ``lang`` and ``source``.

    Returns one row per input row, with ``doc_id`` and

    - ``n_words``, and ``word_chars``: the number of code points in words;
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line of the text;
    - ``n_repeat_words``: the number of words in three-word windows that repeat within the text;
    - ``base_failed``, ``kept``, and the Mahalanobis ``distance`` from the peer group, which is
      null if the base checks fail.

    Null text is treated as empty and fails. Long text is not truncated. A null language or source
    is treated as a regular value. Duplicate rows are all counted. Other columns are ignored, and
    empty input gives an empty result.
    """
    return_type = f"struct<{', '.join(f'{name}: long' for name in COUNTS)}>"
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    # Round to multiples of 1/1024 so that sums are exact and independent of row order.
    features_sql = ", ".join(f"rint({feature} * 1024) / 1024" for feature in FEATURES)
    metrics_df = materialize(
        docs.select(
            "doc_id",
            expr("struct(string(lang) as lang, string(source) as source) as origin"),
            apply_text_udf(_compute_text_counts, return_type, col("text")).alias(
                "counts"
            ),
        )
        .select("doc_id", "origin", "counts.*")
        .withColumn("base_failed", failed)
        .withColumn(
            "x", expr(f"if(base_failed or n_words = 0, null, array({features_sql}))")
        )
    )
    peer_groups_df = materialize(_assign_peer_groups(metrics_df, rules.min_peers))
    assigned_df = materialize(
        lookup_join(metrics_df, peer_groups_df, "origin").drop("origin")
    )
    points_df = assigned_df.where("x is not null").select(
        explode("serves").alias("group"), "x"
    )
    threshold = chi_squared_quantile(1 - rules.tail, len(FEATURES))
    fits_df = fit_robust_covariance(
        points_df, list(FEATURES.values()), rules.search, threshold
    )
    return (
        lookup_join(assigned_df, fits_df, "group")
        .withColumn("distance", sqrt(F.abs(squared_distance(len(FEATURES)))))
        .withColumn(
            "kept", ~col("base_failed") & (zeroifnull("distance") <= threshold**0.5)
        )
        .select("doc_id", *COUNTS[:-1], "base_failed", "kept", "distance")
    )


def _assign_peer_groups(metrics_df: DataFrame, min_peers: int) -> DataFrame:
    """Map each ``origin`` to its peer ``group`` and to all groups fitted on it (``serves``)."""
    counts_df = metrics_df.groupBy("origin").agg(count("x").alias("peers"))
    rollup_sql = """posexplode(transform(sequence(0, 2), width -> struct(
        width,
        if(width < 2, origin.lang, null) as lang,
        if(width < 1, origin.source, null) as source))) as (width, group)"""
    candidates_df = materialize(counts_df.selectExpr("origin", "peers", rollup_sql))
    totals_df = candidates_df.groupBy("group").agg(F.sum("peers").alias("all_peers"))
    assigned_df = materialize(
        lookup_join(candidates_df, totals_df, "group")
        .where(f"all_peers >= {min_peers} or width = 2")
        .groupBy("origin", "peers")
        .agg(F.min("group").alias("group"))
    )
    required_df = lookup_join(
        candidates_df,
        assigned_df.where("peers > 0").select("group"),
        "group",
        "left_semi",
    )
    fit_groups_df = required_df.groupBy("origin").agg(
        collect_list("group").alias("serves")
    )
    return assigned_df.drop("peers").join(fit_groups_df, "origin", "left")


def _compute_text_counts(block: TextBlock) -> pa.Array:
    starts, ends = block.words
    word_hashes = block.hashes(starts, ends)

    line_starts, line_ends = block.between(_LINE_FEED_TABLE)
    has_words = np.searchsorted(starts, line_ends) > np.searchsorted(
        starts, line_starts
    )
    line_hashes = block.hashes(line_starts[has_words], line_ends[has_words])

    counts = (
        word_hashes.sizes,
        word_hashes.sums(ends - starts) - block.count(block.continuations),
        block.count(np.flatnonzero(block.marks(_SYMBOL_TABLE))),
        line_hashes.sizes - line_hashes.as_sets().sizes,
        word_hashes.sums(_get_repeated_window_mask(word_hashes)),
        line_hashes.sizes,
    )
    return pa.StructArray.from_arrays(counts, COUNTS)


def _get_repeated_window_mask(word_hashes: Lists) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within the same text."""
    windows = shingles(word_hashes, WINDOW_WORDS)
    keys = windows.values + mix64(windows.rows.view(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    window_starts = concat_ranges(word_hashes.bounds[:-1], windows.sizes)[
        order[np.append(duplicates, duplicates + 1)]
    ]
    mask = np.zeros(len(word_hashes.values), bool)
    mask[window_starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return mask
