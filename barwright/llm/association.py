"""Association rules from token sets to a verdict, mined with Spark's FP-growth.

Tokens that occur in exactly the same examples are merged into one *item*, so a template of any
length counts as a single item. Only minimal rules are kept: each item must reduce the number of
matching examples, and the rule must not already have 100% confidence without it.
"""

import math
import warnings
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    inline,
    lit,
    map_keys,
    posexplode,
    size,
    sort_array,
    try_divide,
    xxhash64,
)

from barwright.llm.rows import materialize_with_row_ids
from barwright.plans.joins import lookup_join, salted_join
from barwright.plans.scratch import materialize

# Prefix that identifies the verdict item in a basket. No token starts with it.
_VERDICT_PREFIX = "="

# FP-growth recurses once for each item of a basket.
_MAX_DEPTH = 256


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule must hold for at least ``min_examples`` examples, a ``min_support`` fraction of all
    examples, and a ``min_confidence`` fraction of those it matches. Rule length is unlimited unless
    ``max_items`` is set.

    ``max_sets`` affects only the execution plan, never the result. If FP-growth could produce more
    itemsets than that, only those that can still become a minimal rule are extended. Mining then
    warns, because even the number of minimal rules can be exponential in the basket length.
    """

    min_support: float = 0.005
    min_confidence: float = 0.95
    min_examples: int = 5
    max_sets: int = 2**21
    max_items: int | None = None

    def __post_init__(self) -> None:
        if not (0 < self.min_support <= 1 and 0 < self.min_confidence <= 1):
            raise ValueError(
                "min_support and min_confidence must be above 0 and at most 1"
            )
        if self.max_items is not None and self.max_items < 1:
            raise ValueError("max_items must be at least 1")


class MinedRules(NamedTuple):
    """Mining result. ``rules`` has ``items``, ``verdict``, ``confidence`` and ``support`` columns.

    ``vocabulary`` maps each frequent ``token`` to an ``item``, named after its smallest token.
    """

    rules: DataFrame
    vocabulary: DataFrame


def mine_rules(
    examples: DataFrame, config: MiningConfig, is_vague: Column
) -> MinedRules:
    """Mine rules from a materialized table of unique ``row``, distinct ``tokens`` and ``verdict``.

    A ``token`` matching ``is_vague`` may be part of a longer rule, but cannot form a rule alone.
    """
    num_examples = examples.count()
    # The epsilon stops floating-point error from excluding a count exactly at the threshold.
    min_count = max(
        math.ceil(config.min_support * num_examples - 1e-6), config.min_examples, 1
    )
    occurrences = examples.select("row", "verdict", explode("tokens").alias("token"))
    vocabulary = materialize(_build_vocabulary(occurrences, min_count, is_vague))
    baskets = materialize(
        lookup_join(occurrences, vocabulary.where("token = item"), "token", "inner")
        # A single-verdict item cannot be part of a longer minimal rule, so it gets its own basket.
        .groupBy("row", "verdict", expr("if(decisive, item, null)"))
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "verdict")
    )
    itemsets = materialize(_find_supported_itemsets(baskets, min_count, config))
    confidence = (col("hits") / col("fitting")).alias("confidence")
    rules = (
        _filter_minimal_rules(
            itemsets.where(confidence >= config.min_confidence), itemsets
        )
        .withColumn("token", col("items")[0])
        .where((size("items") > 1) | ~is_vague)
        .select(
            "items",
            "verdict",
            confidence,
            try_divide("hits", lit(num_examples)).alias("support"),
        )
    )
    return MinedRules(materialize(rules), vocabulary.select("token", "item"))


def match_rules(records: DataFrame, mined: MinedRules) -> DataFrame:
    """For each ``key``, find the best rule, if any, whose items are all covered by its ``tokens``.

    Returns ``key``, ``verdict``, ``confidence`` and the ``tokens`` that matched the items. Rules
    are ranked by highest confidence, then highest support, then fewest items, then verdict in
    descending order. The inverted index lists each rule only under the item that appears in the
    fewest rules, so a record is checked only against rules that are likely to match.
    """
    rule = expr(
        "struct(confidence, support, -size(items) as brevity, verdict, items) as rule"
    )
    postings = mined.rules.select(rule, explode("items").alias("item"))
    index = materialize(
        salted_join(postings, postings.groupBy("item").count(), "item")
        .groupBy("rule")
        .agg(expr("min(struct(count, item)).item as item"))
        .groupBy("item")
        .agg(collect_list("rule").alias("listed"))
    )
    rule_vocabulary = materialize(mined.vocabulary.join(postings, "item", "left_semi"))
    probes = materialize(
        lookup_join(
            records.select("key", explode("tokens").alias("token")),
            rule_vocabulary,
            "token",
            "inner",
        )
        .groupBy("key", "item")
        .agg(F.min("token").alias("token"))
        .groupBy("key")
        .agg(expr("map_from_entries(collect_list(struct(item, token))) as own"))
    ).withColumn("item", explode(map_keys("own")))
    matches_expr = "filter(listed, rule -> forall(rule.items, item -> map_contains_key(own, item)))"
    tokens_expr = "transform(best.items, item -> own[item]) as tokens"
    return (
        lookup_join(probes, index, "item", "inner")
        .withColumn("best", expr(f"array_max({matches_expr})"))
        .groupBy("key")
        .agg(expr(f"max(struct(best, {tokens_expr})) as found"))
        .where("found.best is not null")
        .select("key", "found.best.verdict", "found.best.confidence", "found.tokens")
    )


def _build_vocabulary(
    occurrences: DataFrame, min_count: int, is_vague: Column
) -> DataFrame:
    """Map each frequent token to an ``item``, grouping by a 128-bit signature of its examples."""
    signature = (
        bit_xor(xxhash64(lit(half), "row")).alias(f"half{half}") for half in (0, 1)
    )
    return (
        occurrences.groupBy("token", "verdict")
        .agg(F.count("*").alias("hits"), *signature)
        .groupBy("token")
        .agg(
            F.max("hits").alias("hits"),
            expr("count(*) = 1 as decisive"),
            expr("array(bit_xor(half0), bit_xor(half1)) as signature"),
        )
        .where(col("hits") >= min_count)
        .groupBy("signature", "decisive", is_vague.alias("vague"))
        .agg(F.min("token").alias("item"), collect_list("token").alias("tokens"))
        .select(explode("tokens").alias("token"), "item", "decisive")
    )


def _find_supported_itemsets(
    baskets: DataFrame, min_count: int, config: MiningConfig
) -> DataFrame:
    """Return the itemsets with at least ``min_count`` ``hits`` for a ``verdict``.

    ``fitting`` is the number of baskets that contain the ``items``, regardless of verdict.
    """
    basket_counts = baskets.groupBy("items", "verdict").count()
    length_stats = (
        basket_counts.groupBy(size("items").alias("length"))
        .agg(F.count("*").alias("kinds"), F.sum("count").alias("baskets"))
        .collect()
    )
    if _estimate_max_itemsets(length_stats, min_count) <= config.max_sets:
        itemsets = _with_hit_counts(
            _mine_frequent_itemsets(
                baskets, min_count, sum(row.baskets for row in length_stats)
            ),
            min_count,
        )
        return (
            itemsets.where(size("items") <= config.max_items)
            if config.max_items
            else itemsets
        )
    length_label = (
        f"at most {config.max_items} items" if config.max_items else "any length"
    )
    warnings.warn(
        f"too many frequent sets: finding rules of {length_label} may take long",
        stacklevel=3,
    )
    return _mine_minimal_itemsets(basket_counts, min_count, config.max_items)


def _with_hit_counts(counts: DataFrame, min_count: int) -> DataFrame:
    """Pair each frequent itemset's per-verdict count (``hits``) with its total (``fitting``)."""
    hits_expr = "collect_list(if(verdict is null, null, struct(verdict, freq as hits))) as verdicts"
    return (
        counts.where(col("freq") >= min_count)
        .groupBy("items")
        .agg(F.max("freq").alias("fitting"), expr(hits_expr))
        .select("items", "fitting", inline("verdicts"))
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, num_baskets: int
) -> DataFrame:
    """Return the ``freq`` of each frequent itemset, per ``verdict`` and overall (null verdict)."""
    labeled_items = array_append(
        "items", concat(lit(_VERDICT_PREFIX), "verdict")
    ).alias("items")
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(num_baskets, min_count),
        numPartitions=num_partitions,
    )
    is_verdict = f"startswith(item, '{_VERDICT_PREFIX}')"
    return (
        fp_growth.fit(baskets.select(labeled_items))
        .freqItemsets.selectExpr(
            f"sort_array(filter(items, item -> not {is_verdict})) as items",
            f"substring(get(filter(items, item -> {is_verdict}), 0), 2) as verdict",
            "freq",
        )
        .where("size(items) > 0")
    )


def _mine_minimal_itemsets(
    basket_counts: DataFrame, min_count: int, max_items: int | None
) -> DataFrame:
    """Mine minimal supported itemsets level by level until none can be extended.

    Every proper subset of a minimal itemset is supported, minimal and below 100% confidence, so
    extending only such itemsets loses no rules. Spark's FP-growth cannot prune the others.
    """
    basket_cols = ("row", "verdict", "count")
    levels = []
    singletons_expr = "explode(transform(items, item -> array(item))) as items"
    candidates = materialize_with_row_ids(basket_counts).selectExpr(
        *basket_cols, singletons_expr
    )
    for length in count(1):
        grouped = candidates.groupingSets(
            [["items", "verdict"], ["items"]], "items", "verdict"
        )
        itemsets = materialize(
            _with_hit_counts(grouped.agg(F.sum("count").alias("freq")), min_count)
        )
        levels.append(
            materialize(_filter_minimal_rules(itemsets, levels[-1]))
            if levels
            else itemsets
        )
        extendable = levels[-1].where("hits < fitting").select("items")
        if length == max_items or extendable.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        prefix_groups = materialize(
            lookup_join(candidates, extendable, "items", "left_semi")
            .groupBy(*basket_cols, F.slice("items", 1, length - 1).alias("stem"))
            .agg(sort_array(collect_list(element_at("items", -1))).alias("tips"))
        )
        candidates = (
            prefix_groups.select("*", posexplode("tips").alias("place", "tip"))
            .withColumn("later", expr("explode(slice(tips, place + 2, size(tips)))"))
            .selectExpr(*basket_cols, "concat(stem, array(tip, later)) as items")
        )


def _estimate_max_itemsets(length_stats: list[Row], min_count: int) -> float:
    """Return an upper bound on the number of frequent itemsets.

    The few longest baskets are skipped, as they cannot make an itemset frequent on their own.
    """
    num_skipped, distinct_bound, total_bound = 0, 0, 0
    for length, num_distinct, num_baskets in sorted(length_stats, reverse=True):
        if length > _MAX_DEPTH:
            return math.inf
        if not distinct_bound and num_skipped + num_baskets < min_count:
            num_skipped += num_baskets
        else:
            distinct_bound = distinct_bound + (num_distinct << length)
            total_bound = total_bound + (num_baskets << length)
    return min(distinct_bound, total_bound / (min_count - num_skipped))


def _filter_minimal_rules(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Keep ``rules`` where removing any one item gives more matches and under 100% confidence."""
    subsets = itemsets.where("hits < fitting").selectExpr(
        "struct(items, verdict) as part", "fitting"
    )
    subsets_expr = (
        "transform(items, item -> struct(array_remove(items, item) as items, verdict))"
    )
    multi_item_rules = rules.where("size(items) > 1").selectExpr(
        "struct(*) as rule", f"explode({subsets_expr}) as part"
    )
    return (
        lookup_join(multi_item_rules, subsets, "part", "inner")
        .where("fitting > rule.fitting")
        .groupBy("rule")
        .count()
        .where("count = size(rule.items)")
        .select("rule.*")
        .unionByName(rules.where("size(items) = 1"))
    )
