"""Detect tickers with duplicated bars, which are double-counted in ranks, index and breadth.

Enumerating every pair of tickers that share a bar would be quadratic when a provider error copies
one series to many symbols. Two steps avoid this while keeping the result exact:

1. Tickers with identical sets of shared bars are deduplicated into one *profile*.
2. Profiles are grouped into tiles, keeping similar profiles together. Only tile pairs that share
   bars on enough dates are candidates; a task compares their bitmaps and emits one row per profile.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    size,
    struct,
    unix_date,
    xxhash64,
)

from barwright.operators.prices import coerce_prices
from barwright.plans.components import find_connected_components
from barwright.plans.joins import lookup_join
from barwright.plans.ranks import with_row_numbers
from barwright.plans.scratch import materialize
from barwright.plans.sizing import measure_groups, materialize_if_needed
from barwright.rules import require_positive
from barwright.sources.schemas import PRICE_FIELDS

_TILE_PAIR_KEY = ("left_tile", "right_tile")
_TILES_PER_STRIPE = 16
_MATMUL_BATCH_SIZE = 4096


def find_mirrored_tickers(
    prices: DataFrame, min_dates: int = 5, tile_size: int = 1024
) -> DataFrame:
    """Group tickers linked, directly or transitively, by equal bars on ``min_dates`` or more dates."""
    require_positive(min_dates=min_dates, tile_size=tile_size)
    shared_bars = materialize(_find_shared_bars(prices))
    signatures = _compute_ticker_signatures(shared_bars, min_dates)
    profiles = materialize(_assign_profile_ids(signatures))
    edges = materialize(
        _find_profile_links(shared_bars, profiles, min_dates, tile_size)
    )

    components = find_connected_components(
        edges.selectExpr("node as left", "partner as right")
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked_profiles = (
        profiles.join(degrees, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "signature",
            "ticker",
            "weight",
            "coalesce(root, node) as root",
            "coalesce(links, 0) + weight - 1 as link_count",
        )
        .where("link_count > 0")
    )
    groups = linked_profiles.groupBy("root").agg(
        F.min("ticker").alias("group_ticker"), F.sum("weight").alias("group_size")
    )
    output_cols = ("group_ticker", "group_size", "link_count")
    profile_groups = lookup_join(linked_profiles, groups, "root", "inner").select(
        "signature", *output_cols
    )
    return lookup_join(signatures, profile_groups, "signature", "inner").select(
        "ticker", *output_cols
    )


def _find_shared_bars(prices: DataFrame) -> DataFrame:
    """Return each ticker's traded bars shared with another ticker, with ``holders`` as the count."""
    bar_values = (*((col(name) + 0.0).alias(name) for name in PRICE_FIELDS), "volume")
    ticker_bars = (
        coerce_prices(prices)
        .dropna(subset=["date", "ticker", *PRICE_FIELDS])
        .where("volume > 0")
        .select("ticker", struct("date", *bar_values).alias("bar"))
        .withColumn("digest", xxhash64("bar"))
    )
    # Most bars are unique, so filter them out first by shuffling only their hashes.
    duplicate_hashes = materialize_if_needed(
        ticker_bars.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidates = materialize_if_needed(
        lookup_join(ticker_bars, duplicate_hashes, "digest", "left_semi")
        .drop("digest")
        .distinct()
    )
    ticker_counts = (
        candidates.groupBy("bar").agg(count("*").alias("holders")).where("holders > 1")
    )
    return lookup_join(candidates, ticker_counts, "bar", "inner")


def _compute_ticker_signatures(shared_bars: DataFrame, min_dates: int) -> DataFrame:
    """Compute a 128-bit bar ``signature`` and an ``anchor`` for tickers with enough shared dates.

    The anchor is the hash of the ticker's most widely shared bar, so similar tickers tend to have
    the same anchor.
    """
    hashes = (
        bit_xor(xxhash64(lit(seed), "bar")).alias(seed) for seed in ("one", "two")
    )
    signatures = shared_bars.groupBy("ticker").agg(
        struct(count("*").alias("bars"), *hashes).alias("signature"),
        F.max(struct("holders", xxhash64("bar").alias("digest")))["digest"].alias(
            "anchor"
        ),
        size(collect_set("bar.date")).alias("dates"),
    )
    return signatures.where(col("dates") >= min_dates)


def _assign_profile_ids(signatures: DataFrame) -> DataFrame:
    """Assign a ``node`` ID to each signature, in anchor order.

    Each profile keeps its smallest ticker, and its number of tickers as ``weight``.
    """
    profiles = (
        signatures.groupBy("signature", "anchor")
        .agg(F.min("ticker").alias("ticker"), count("*").alias("weight"))
        .withColumn("everything", lit(0))
    )
    group_sizes = measure_groups(profiles, "everything")
    numbered = with_row_numbers(profiles, group_sizes, {"node": ["anchor", "ticker"]})
    return numbered.select("signature", "ticker", "weight", "node")


def _find_profile_links(
    shared_bars: DataFrame, profiles: DataFrame, min_dates: int, tile_size: int
) -> DataFrame:
    """Return one row per linked profile and tile pair.

    ``links`` counts the linked tickers, and ``partner`` is a node in the same connected component.
    """
    profile_slots = profiles.selectExpr(
        "ticker",
        "weight",
        f"node div {tile_size} as tile",
        f"int(node % {tile_size}) as slot",
    )
    bitmap_words = (
        expr(f"bit_or(if(slot div 64 = {word}, shiftleft(1L, slot % 64), 0))")
        for word in range(math.ceil(tile_size / 64))
    )
    cells = materialize(
        lookup_join(shared_bars, profile_slots, "ticker", "inner")
        .groupBy(struct("bar", "tile").alias("cell"))
        .agg(array(*bitmap_words).alias("bits"), count("*").alias("profiles"))
    )
    candidates = materialize(
        _find_candidate_tile_pairs(cells.select("cell.*", "profiles"), min_dates)
    )
    weights = (
        profile_slots.where("weight > 1")
        .groupBy("tile")
        .agg(collect_list(struct("slot", "weight")).alias("heavy"))
    )
    pair_bars = candidates
    pairs = candidates.select(*_TILE_PAIR_KEY).distinct()
    for side in ("left", "right"):
        cell_key = struct("bar", col(f"{side}_tile").alias("tile")).alias("cell")
        bitmaps = cells.selectExpr("cell", f"bits as {side}_bits")
        pair_bars = lookup_join(
            pair_bars.select("*", cell_key),
            bitmaps,
            "cell",
            sized_like=candidates.select(cell_key),
        )
        pair_bars = pair_bars.drop("cell")
        pairs = pairs.join(
            weights.toDF(f"{side}_tile", f"{side}_heavy"), f"{side}_tile", "left"
        )

    # Tile pairs are small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
    num_partitions = profiles.sparkSession.sparkContext.defaultParallelism
    tables = pair_bars.withColumn("day", unix_date("bar.date")).drop(
        "bar"
    ), materialize(pairs)
    grouped_bars, grouped_pairs = (
        table.repartition(num_partitions, *_TILE_PAIR_KEY).groupBy(*_TILE_PAIR_KEY)
        for table in tables
    )
    return grouped_bars.cogroup(grouped_pairs).applyInArrow(
        lambda bars, pair: _compare_tiles(
            bars, pair.to_pylist()[0], min_dates, tile_size
        ),
        "node long, partner long, links long",
    )


def _find_candidate_tile_pairs(cells: DataFrame, min_dates: int) -> DataFrame:
    """Return each shared ``bar`` of tile pairs that share bars on at least ``min_dates`` dates."""
    return (
        generate_tile_pairs(cells)
        .groupBy(*_TILE_PAIR_KEY)
        .agg(collect_list("bar").alias("bars"))
        .where(size(array_distinct("bars.date")) >= min_dates)
        .select(*_TILE_PAIR_KEY, explode("bars").alias("bar"))
    )


def generate_tile_pairs(cells: DataFrame) -> DataFrame:
    """Pair tiles that share a ``bar``; a tile pairs with itself if several ``profiles`` have it.

    The self-join is salted to handle skew: a bar's tiles are hashed into buckets (stripes), and
    each pair of stripes gets its own join key. This bounds the pairs per key, regardless of how
    many tiles contain the bar.
    """
    stripe_count = ceil(count("*") / _TILES_PER_STRIPE).alias("stripes")
    with_stripes = lookup_join(
        cells, materialize_if_needed(cells.groupBy("bar").agg(stripe_count)), "bar"
    )
    salt = "pmod(xxhash64(tile), stripes)"
    all_salts = "explode(sequence(0L, stripes - 1))"
    left = with_stripes.selectExpr(
        "bar", "tile left_tile", "profiles", f"{salt} down", f"{all_salts} across"
    )
    right = with_stripes.selectExpr(
        "bar", "tile right_tile", f"{all_salts} down", f"{salt} across"
    )
    return left.join(right, ["bar", "down", "across"]).where(
        "left_tile < right_tile or (left_tile = right_tile and profiles > 1)"
    )


def _compare_tiles(
    pair_bars: pa.Table, pair: dict, min_dates: int, tile_size: int
) -> pa.Table:
    """Link the profiles of two tiles that share bars on at least ``min_dates`` dates."""
    left_bits, right_bits = (
        np.asarray(pc.list_flatten(pair_bars[name])).reshape(len(pair_bars), -1)
        for name in ("left_bits", "right_bits")
    )
    is_linked = (
        _count_shared_dates(
            left_bits, right_bits, pair_bars["day"].to_numpy(), tile_size
        )
        >= min_dates
    )
    if pair["left_tile"] == pair["right_tile"]:
        sides, adjacency = ["left"], is_linked & ~np.eye(tile_size, dtype=bool)
    else:
        zeros = np.zeros_like(is_linked)
        sides, adjacency = ["left", "right"], np.block(
            [[zeros, is_linked], [is_linked.T, zeros]]
        )

    nodes = np.concatenate(
        [pair[f"{side}_tile"] * tile_size + np.arange(tile_size) for side in sides]
    )
    link_counts = adjacency.sum(axis=1)
    for offset, side in zip((0, tile_size), sides):
        for profile in pair[f"{side}_heavy"] or ():
            link_counts += adjacency[offset + profile["slot"]] * (profile["weight"] - 1)
    columns = {
        "node": nodes,
        "partner": nodes[_find_local_component_roots(adjacency)],
        "links": link_counts,
    }
    return pa.table(columns).filter(link_counts > 0)


def _count_shared_dates(
    left: np.ndarray, right: np.ndarray, days: np.ndarray, tile_size: int
) -> np.ndarray:
    """Count the dates with a shared bar for each pair of ``left`` and ``right`` bitmap slots.

    This is a matrix product over the bars, with identical bitmaps deduplicated and weighted by
    count. Only dates on which a profile has multiple bars need a separate product, to avoid
    double counting.
    """

    def count_cooccurrences(row_mask: np.ndarray) -> np.ndarray:
        bitmaps, counts = np.unique(
            np.hstack([left[row_mask], right[row_mask]]), axis=0, return_counts=True
        )
        total = np.zeros((tile_size, tile_size), np.float32)
        for batch in np.array_split(
            np.arange(len(counts)), len(counts) // _MATMUL_BATCH_SIZE + 1
        ):
            bits = np.unpackbits(
                bitmaps[batch].view(np.uint8), axis=1, bitorder="little"
            )
            left_matrix, right_matrix = (
                half[:, :tile_size].astype(np.float32) for half in np.hsplit(bits, 2)
            )
            total += (left_matrix.T * counts[batch].astype(np.float32)) @ right_matrix
        return total

    _, day_ids = np.unique(days, return_inverse=True)
    daily_bitmaps = np.zeros((day_ids.max() + 1, left.shape[1]), np.uint64)
    np.bitwise_or.at(daily_bitmaps, day_ids, left.view(np.uint64))
    daily_bit_counts = np.bincount(
        day_ids, np.bitwise_count(left.view(np.uint64)).sum(axis=1)
    )
    has_multiple_bars = daily_bit_counts > np.bitwise_count(daily_bitmaps).sum(axis=1)
    daily_matches = (
        count_cooccurrences(day_ids == day_id) > 0
        for day_id in np.flatnonzero(has_multiple_bars)
    )
    return sum(daily_matches, count_cooccurrences(~has_multiple_bars[day_ids]))


def _find_local_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each vertex of a small undirected graph to the lowest vertex in its component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = np.array([start] if roots[start] < 0 else [], dtype=int)
        while frontier.size:
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
