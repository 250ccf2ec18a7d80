"""Near-duplicate detection using MinHash LSH, b-bit signature filtering and exact Jaccard checks.

A *node* is a distinct text, and a *bucket* holds the nodes that match in one LSH band. The result
is equivalent to verifying every pair in every bucket, without enumerating those pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, xxhash64

from barwright.llm.minhash import (
    MinHashConfig,
    estimated_similarity,
    meets_jaccard_threshold,
    get_candidate_mask,
    shingle_set,
    sketch,
    find_spanning_links,
)
from barwright.llm.rows import (
    select_with_row_hash,
    with_bloom_filter_flag,
    materialize_with_row_ids,
    replicate_rows,
    with_representatives,
)
from barwright.llm.text import Lists
from barwright.plans.components import find_connected_components
from barwright.plans.joins import salted_join
from barwright.plans.scratch import materialize

# A task compares two tiles of about this many shingles. A node counts as at least _NODE_SHINGLES.
TILE_SHINGLES = 500_000
_NODE_SHINGLES = 250
_MIN_FILL = 1 / 16
_CELL_KEYS = ("bucket", "low", "high")

# With up to this many tiles of nodes outside the hub's component, comparing signatures is cheaper
# than counting shared shingles.
_SMALL_BUCKET_TILES = 4


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group documents into connected components of near-duplicate texts.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's
    smallest id, nulls last), ``kept``, ``group_size`` and ``row_hash``. Shingles are computed over
    the full text after ASCII lowercasing. A text shorter than one shingle produces a single shingle
    of all its words. Null and blank texts have no shingles and never match. For other duplicate
    rows, exactly one is kept. Other columns only break ties between rows with the same id, and
    empty input produces an empty result.

    Each node is first compared with the hub of each of its buckets, which connects a cluster of
    near duplicates with one comparison per member. Buckets that still span multiple components are
    then searched in bounded-size tiles, for cross-component links only. Signatures are shuffled to
    the tiles first, and full shingle sets are joined only for nodes that pass the signature filter.
    """
    sketches = materialize_with_row_ids(
        select_with_row_hash(docs)
        .select(
            "doc_id",
            "row_hash",
            _node_id(),
            sketch(col("text"), config).alias("sketch"),
        )
        .select("doc_id", "row_hash", "node", "sketch.*")
    )
    candidates = materialize(_find_candidates(sketches))
    hub_pairs = materialize(_build_hub_pairs(candidates))
    candidate_pairs = materialize(
        _filter_by_estimated_similarity(hub_pairs, candidates, config)
    )
    # A hub is compared with its whole bucket, so further links need at least two other members.
    large_bucket_nodes = candidates.where("largest_bucket > 2").select("node")
    required_nodes = candidate_pairs.selectExpr(
        "explode(array(node, hub)) as node"
    ).union(large_bucket_nodes)
    shingle_sets = materialize(
        _load_shingle_sets(
            docs, candidates.join(required_nodes.distinct(), "node"), config
        )
    )

    hub_sets = materialize(
        _select_node_shingle_sets(
            candidate_pairs.selectExpr("hub as node"), shingle_sets
        )
    )
    hub_links = materialize(
        _join_node_and_hub(
            candidate_pairs,
            "shingles",
            _select_node_shingle_sets(candidate_pairs, shingle_sets),
            hub_sets,
        )
        .where(meets_jaccard_threshold("shingles", "hub_shingles", config))
        .selectExpr("node as left", "hub as right")
    )
    roots = materialize(find_connected_components(hub_links))
    members = materialize(_with_components(hub_pairs, roots, candidates))
    cross_links = materialize(
        _find_cross_component_links(
            members, candidates, shingle_sets, config, tile_shingles
        )
    )
    if not cross_links.isEmpty():
        roots = materialize(find_connected_components(cross_links.union(roots)))

    # Exact duplicates share a node, so they form a group even if that node has no links.
    with_roots = salted_join(
        sketches.drop("signature", "buckets"), roots, "node"
    ).withColumn("root", expr("if(n_shingles > 0, coalesce(root, node), null)"))
    return with_representatives(
        materialize(with_roots.drop("node")), "root"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "keep_id as component_id",
        "kept",
        "group_size",
        "row_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all their original columns."""
    return replicate_rows(docs, find_near_duplicates(docs, config), col("kept"))


def _node_id() -> Column:
    return expr("unhex(left(sha2(coalesce(string(text), ''), 256), 32)) as node")


def _copy_id() -> Column:
    """Return a hash that distinguishes documents with the same text by their ``doc_id``."""
    return xxhash64("node", "doc_id").alias("holder")


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values, using a fixed-size aggregation buffer."""
    return F.min(xxhash64(column)) < F.max(xxhash64(column))


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with those ``buckets`` and their total size (``company``)."""
    entries = sketches.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), _has_multiple_values("node").alias("mixed"))
        .where("mixed")
        .drop("mixed")
    )
    prefiltered = with_bloom_filter_flag(entries, shared_buckets, "bucket").where(
        "sifted"
    )
    node_stats = (
        salted_join(prefiltered, shared_buckets, "bucket", "inner", sized_like=entries)
        .groupBy("node")
        .agg(
            collect_set("bucket").alias("buckets"),
            F.sum("size").alias("company"),
            F.max("size").alias("largest_bucket"),
        )
    )
    signatures = sketches.select("node", "n_shingles", "signature", _copy_id())
    return node_stats.join(signatures.dropDuplicates(["node"]), "node")


def _build_hub_pairs(candidates: DataFrame) -> DataFrame:
    """Pair each bucket member with its ``hub``, the member with the largest total bucket size."""
    members = candidates.select("node", "company", explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(expr("max(struct(company, node)).node as hub"))
    return (
        salted_join(members, materialize(hubs), "bucket")
        .where("node != hub")
        .drop("company")
    )


def _join_node_and_hub(
    pairs: DataFrame, column: str, nodes: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Add ``column`` for each pair's node and hub. The hub join is salted to handle skew."""
    hub_values = hubs.selectExpr("node as hub", f"{column} as hub_{column}")
    with_node_values = pairs.join(nodes.select("node", column), "node")
    return salted_join(with_node_values, hub_values, "hub", sized_like=pairs)


def _filter_by_estimated_similarity(
    hub_pairs: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    pairs = _join_node_and_hub(
        hub_pairs.select("node", "hub").distinct(), "signature", candidates, candidates
    )
    estimate = estimated_similarity("signature", "hub_signature", config)
    return pairs.where(estimate >= config.min_estimate).select("node", "hub")


def _load_shingle_sets(
    docs: DataFrame, required_nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Rescan the texts and compute the full shingle set from one document per required node."""
    texts = docs.select(_node_id(), "doc_id", "text").select("node", "text", _copy_id())
    prefiltered = with_bloom_filter_flag(texts, required_nodes, "holder").where(
        "sifted"
    )
    return prefiltered.select(
        "node", shingle_set(col("text"), config).alias("shingles")
    )


def _select_node_shingle_sets(nodes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return one shingle set per node in ``nodes``, plus a few Bloom filter false positives."""
    return (
        with_bloom_filter_flag(shingle_sets, nodes, "node")
        .where("sifted")
        .drop("sifted")
        .dropDuplicates(["node"])
    )


def _with_components(
    hub_pairs: DataFrame, roots: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Add each node's current component (``piece``) and whether its hub's differs (``stray``)."""
    sized_pairs = hub_pairs.join(
        candidates.where("largest_bucket > 2").select("node", "n_shingles"), "node"
    )
    return salted_join(
        sized_pairs.join(roots, "node", "left"),
        roots.toDF("hub", "hub_root"),
        "hub",
        sized_like=hub_pairs,
    ).selectExpr(
        *("bucket", "node", "n_shingles"),
        "coalesce(root, node) as piece",
        "coalesce(root, node) != coalesce(hub_root, hub) as stray",
    )


def _count_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Count the tiles outside and inside the hub's component for each multi-component bucket.

    The same nodes often collide in many bands, so buckets are deduplicated by membership. When few
    nodes are outside the hub's component they are cheap to replicate, so the hub's component is
    split into smaller tiles.
    """
    node_load = f"greatest(n_shingles, {_NODE_SHINGLES}) / {tile_shingles}"
    unmatched_load = f"sum(if(stray, {node_load}, 0))"
    hub_load = f"sum(if(stray, 0, {node_load}))"
    fill_factor = f"least(greatest({unmatched_load}, {_MIN_FILL}d), 1)"
    return materialize(
        members.groupBy("bucket")
        .agg(
            expr(f"int(ceil({unmatched_load})) as stray_tiles"),
            expr(f"int(ceil({hub_load} / {fill_factor})) as hub_tiles"),
            _has_multiple_values("piece").alias("broken"),
            expr(
                "struct(bit_xor(xxhash64(node)), bit_xor(xxhash64(1, node))) as membership"
            ),
        )
        .where("broken")
        .dropDuplicates(["membership"])
        .drop("broken", "membership")
    )


def _filter_linkable_members(
    members: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep the ``members`` that share enough shingles with other components to possibly match.

    Texts that only share a template produce huge buckets; this filter prunes them in linear time.
    """
    nodes = members.select("node", "piece", "n_shingles").distinct()
    nodes = materialize(
        nodes.join(_select_node_shingle_sets(members, shingle_sets), "node")
    )
    node_shingles = nodes.withColumn("shingle", explode("shingles")).drop("shingles")
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(_has_multiple_values("piece").alias("crosses"))
        .where("crosses")
    )
    linkable_nodes = (
        salted_join(node_shingles, materialize(shared_shingles), "shingle", "inner")
        .groupBy("node", "n_shingles")
        .count()
        .where(f"100 * count >= {config.min_percent} * n_shingles")
    )
    return members.join(linkable_nodes, "node", "left_semi")


def _find_cross_component_links(
    members: DataFrame,
    candidates: DataFrame,
    shingle_sets: DataFrame,
    config: MinHashConfig,
    tile_shingles: int,
) -> DataFrame:
    """Compare each tile outside the hub's component with itself and its bucket's later tiles."""
    tile_counts = _count_tiles(members, tile_shingles)
    is_large = col("stray_tiles") > _SMALL_BUCKET_TILES
    if not tile_counts.where(is_large).isEmpty():
        with_counts = materialize(salted_join(members, tile_counts, "bucket", "inner"))
        linkable_members = _filter_linkable_members(
            with_counts.where(is_large), shingle_sets, config
        )
        remaining = with_counts.where(~is_large).unionByName(linkable_members)
        members = materialize(remaining.select(members.columns))
        tile_counts = _count_tiles(members, tile_shingles)

    def filter_by_signature(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("tile")
        return cell.filter(get_candidate_mask(*_unpack_cell(cell), config))

    def find_cell_links(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("tile")
        signatures, components, num_probes = _unpack_cell(cell)
        cell_sets = Lists.from_arrow(cell["shingles"])
        links = find_spanning_links(
            signatures, cell_sets, components, num_probes, config
        )
        left, right = np.array(list(links), np.int64).reshape(-1, 2).T
        return pa.table(
            {"left": cell["piece"].take(left), "right": cell["piece"].take(right)}
        )

    tile_expr = "if(stray, pmod(hash(node), stray_tiles), stray_tiles + pmod(hash(node), hub_tiles))"
    partner_expr = "explode(sequence(0, stray_tiles + if(stray, hub_tiles, 0) - 1))"
    cells = (
        salted_join(members, tile_counts, "bucket", "inner")
        .join(candidates.select("node", "signature"), "node")
        .withColumn("tile", expr(tile_expr))
        .withColumn("partner", expr(partner_expr))
        # Each cell also compares its lower tile with itself, so only the last needs a self-pair.
        .where("tile != partner or tile = stray_tiles + hub_tiles - 1")
        .selectExpr(
            *("bucket", "tile", "node", "piece", "signature"),
            "least(tile, partner) as low",
            "greatest(tile, partner) as high",
        )
    )
    # Signature filtering is CPU-heavy, so stop Spark from coalescing these small partitions.
    num_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_cells = cells.repartition(num_partitions, *_CELL_KEYS).groupBy(*_CELL_KEYS)
    prefiltered = materialize(
        grouped_cells.applyInArrow(filter_by_signature, cells.schema)
    )
    return (
        prefiltered.join(_select_node_shingle_sets(prefiltered, shingle_sets), "node")
        .groupBy(*_CELL_KEYS)
        .applyInArrow(find_cell_links, "left binary, right binary")
    )


def _unpack_cell(cell: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the signatures, component labels and lower tile size of a cell sorted by tile."""
    signatures = Lists.from_arrow(cell["signature"]).values.reshape(len(cell), -1)
    components = np.asarray(cell["piece"].combine_chunks().dictionary_encode().indices)
    return (
        signatures,
        components,
        int((cell["tile"].to_numpy() == cell["low"][0].as_py()).sum()),
    )
