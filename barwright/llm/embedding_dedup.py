"""Near-duplicate embedding detection, using binary codes to prefilter exact cosine comparisons.

A *node* is a distinct vector. A *clique* is a node's duplicates, or a whole crowd (dense cluster);
its rows are all linked without a search. Nodes with the same label in an LSH band share a *bucket*,
and a *cell* is a bucket, or a pair of tiles of a large one. Only codes and a few labels are
shuffled to the cells. Full vectors are joined in only for the few candidate nodes that a confidence
bound could not rule out. The pairs are never materialized as a table.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    nvl2,
    size,
)
from pyspark.sql.types import StructType

from barwright.llm.binary_codes import CosineSimilarityConfig, Codes, rescale_vectors
from barwright.llm.crowds import Crowds
from barwright.llm.direction_bands import Bands
from barwright.llm.memory import releasing
from barwright.llm.rows import with_bloom_filter_flag, materialize_with_row_ids
from barwright.llm.text import Lists
from barwright.plans.components import find_connected_components
from barwright.plans.joins import lookup_join, salted_join
from barwright.plans.rows import with_columns_evaluated_once
from barwright.plans.scratch import materialize

# Number of bands searched per pass, which bounds the shuffle files needed at any one time.
BANDS_PER_PASS = 32

_CODE_COLUMNS = ("node", "clique", "dimensions", "words", "factors")
_CELL_KEYS = ("band", "dimensions", "bucket", "low", "high")
_EXACT_COMPONENTS = 2**18


def find_near_duplicate_embeddings(
    embeddings: DataFrame, closeness: CosineSimilarityConfig = CosineSimilarityConfig()
) -> DataFrame:
    """Link similar rows (``vec_id``, ``embedding``) and group them into connected components.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that is its own id).
    Pairs whose double-precision cosine similarity is below the threshold are never linked.

    Vectors that are null, empty or zero, or contain a null or non-finite component, have no links.
    Others, of any size, link only to vectors of the same dimension. Duplicate rows link to each
    other and get the same result. ``component_id`` is null only if all ids in the component are.
    Other columns are ignored, and empty input gives an empty result.
    """
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) and exists(vector, x -> x != 0)"
    )
    digest = expr(
        f"if({is_valid}, struct(xxhash64(vector), xxhash64(1, vector)), null)"
    )
    rows = embeddings.selectExpr("vec_id", "cast(embedding as array<double>) as vector")
    rows = with_columns_evaluated_once(rows, {"digest": digest})
    by_digest = rows.where("digest is not null").groupBy("digest")
    agg_exprs = (
        "first(vector) as vector",
        "count(*) as copies",
        "min(vec_id) as first_id",
    )
    distinct = materialize_with_row_ids(by_digest.agg(*map(expr, agg_exprs)))
    distinct = distinct.withColumnRenamed("row", "node")
    num_nodes = distinct.count()
    crowds = Crowds.find(distinct, num_nodes, closeness)
    bands = Bands.plan(num_nodes, closeness)
    nodes = materialize(_encode_vectors(distinct, crowds, bands, closeness))

    band_batches = batched(range(bands.count), BANDS_PER_PASS)
    cell_batches = (
        _replicate_to_cells(nodes, bands, band_ids, closeness.tile_rows)
        for band_ids in band_batches
    )
    candidates = reduce(
        DataFrame.union,
        (
            materialize(_find_candidate_nodes(cells, closeness))
            for cells in cell_batches
        ),
    )
    links = materialize(_confirmed(candidates, distinct, nodes, closeness))

    ids = materialize(rows.drop("vector"))
    node_stats = materialize(_summarize_node_links(nodes, links))
    valid_rows = salted_join(
        ids.where("digest is not null"), node_stats, "digest"
    ).drop("digest")
    invalid_rows = ids.where("digest is null").selectExpr("vec_id", "0L", "vec_id")
    return valid_rows.union(invalid_rows).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _encode_vectors(
    distinct: DataFrame, crowds: Crowds, bands: Bands, closeness: CosineSimilarityConfig
) -> DataFrame:
    """Replace each vector with its ``clique``, band ``labels``, binary codes and code factors."""

    @releasing
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = np.asarray(batch["dimensions"])
            for same_dim in (
                batch.filter(dimensions == dim) for dim in np.unique(dimensions)
            ):
                vectors = _arrow_to_matrix(same_dim["vector"])
                codes = Codes.of(vectors, closeness.seed)
                cliques = crowds.cliques(vectors, np.asarray(same_dim["node"]))
                new_columns = cliques, *map(
                    _matrix_to_arrow,
                    (bands.labels(vectors), codes.words, codes.factors),
                )
                yield pa.record_batch(
                    [*same_dim.drop_columns("vector").columns, *new_columns],
                    schema.names,
                )

    with_dimensions = distinct.withColumn("dimensions", size("vector"))
    code_ddl = "clique long, labels array<int>, words array<long>, factors array<float>"
    schema = StructType(
        [*with_dimensions.drop("vector").schema, *StructType.fromDDL(code_ddl)]
    )
    return with_dimensions.mapInArrow(encode, schema)


def _replicate_to_cells(
    nodes: DataFrame, bands: Bands, band_ids: Sequence[int], tile_rows: int
) -> DataFrame:
    """Replicate each node's codes to every cell it belongs to in the given bands.

    A large bucket is split into tiles, and each pair of tiles forms a cell. Its largest crowd, the
    ``core``, occupies the last tiles, which need not be compared with each other.
    """
    entries = nodes.withColumn("band", explode(lit(list(band_ids)))).selectExpr(
        *_CODE_COLUMNS,
        "band",
        "xxhash64(band, dimensions, labels[band]) as bucket",
        f"slice(labels, 1, least(band, {bands.early})) as earlier",
    )
    large_buckets = materialize(
        entries.groupBy("bucket", expr("if(clique < 0, clique, null) as crowd"))
        .count()
        .withColumn("crowded", nvl2("crowd", "count", lit(0)))
        .groupBy("bucket")
        .agg(expr("sum(count) as size"), expr("max(struct(crowded, crowd)) as top"))
        .where(col("size") > tile_rows)
        .selectExpr(
            "bucket",
            "top.crowd as core",
            f"int(ceil(top.crowded / {tile_rows})) as core_tiles",
            f"int(ceil((size - top.crowded) / {tile_rows})) as loose_tiles",
        )
    )
    core_tile_sql = "loose_tiles + pmod(hash(node), core_tiles)"
    tile_sql = f"if(clique = core, {core_tile_sql}, pmod(hash(node), loose_tiles))"
    return (
        lookup_join(entries, large_buckets, "bucket")
        .fillna({"core_tiles": 0, "loose_tiles": 1})
        .withColumn("partners", expr("loose_tiles + if(clique = core, 0, core_tiles)"))
        .where("partners > 0")
        .withColumn("tile", expr(tile_sql))
        .withColumn("partner", expr("explode(sequence(0, partners - 1))"))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .select(*dict.fromkeys((*_CELL_KEYS, "tile", "earlier", *_CODE_COLUMNS)))
    )


def _find_candidate_nodes(
    cells: DataFrame, closeness: CosineSimilarityConfig
) -> DataFrame:
    """Return the nodes of each cell that belong to a pair the binary codes cannot rule out."""

    def prefilter_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("tile")
        return cell.take(np.union1d(*_find_unresolved_pairs(cell, closeness)))

    return cells.groupBy(*_CELL_KEYS).applyInArrow(prefilter_cell, cells.schema)


def _confirmed(
    suspects: DataFrame,
    distinct: DataFrame,
    nodes: DataFrame,
    closeness: CosineSimilarityConfig,
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Returns a row for each node with links in a cell: ``linked`` is the number of linked rows, and
    ``reached`` is the clique at the root of its component within that cell.
    """

    def verify_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("tile")
        left, right = _find_unresolved_pairs(cell, closeness)
        is_similar = (
            _compute_cosine_similarities(_arrow_to_matrix(cell["vector"]), left, right)
            >= closeness.min_cosine
        )
        left, right = left[is_similar], right[is_similar]
        copies = np.asarray(cell["copies"])
        link_counts = np.zeros(len(cell), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        root_cliques = cell["clique"].take(
            _find_component_roots(len(cell), left, right)
        )
        columns = {
            "node": cell["node"],
            "clique": cell["clique"],
            "linked": link_counts,
        }
        return pa.table(columns | {"reached": root_cliques}).filter(link_counts > 0)

    def select_candidates(df: DataFrame, *columns: str) -> DataFrame:
        return (
            with_bloom_filter_flag(df, suspects, "node")
            .where("sifted")
            .select("node", *columns)
        )

    return (
        suspects.join(select_candidates(distinct, "copies", "vector"), "node")
        .join(select_candidates(nodes, "labels"), "node")
        .withColumn("earlier", expr("slice(labels, 1, band)"))
        .drop("labels")
        .groupBy(*_CELL_KEYS)
        .applyInArrow(verify_cell, "node long, clique long, linked long, reached long")
    )


def _find_unresolved_pairs(
    cell: pa.Table, closeness: CosineSimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that need an exact cosine. The cell must be sorted by tile.

    A pair that collides in several bands is assigned to the first, so it is counted only once. The
    prefilter sees just the first few ``earlier`` labels, so it may keep more pairs, never fewer.
    """
    dimensions, low, high = (
        cell[name][0].as_py() for name in ("dimensions", "low", "high")
    )
    words = _arrow_to_matrix(cell["words"]).view(np.uint64).reshape(len(cell), -1, 2)
    codes = Codes(words, _arrow_to_matrix(cell["factors"]), dimensions, closeness.seed)
    cliques = np.asarray(cell["clique"])
    low_end, high_start = np.searchsorted(np.asarray(cell["tile"]), [low + 1, high])
    first_tile = slice(low_end)
    second_tile = first_tile if low == high else slice(high_start, None)
    is_candidate = codes.may_be_close(first_tile, second_tile, closeness)
    is_candidate &= (np.less if low == high else np.not_equal)(
        cliques[:low_end, None], cliques[high_start:]
    )
    left, right = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
    right += high_start
    for labels in _arrow_to_matrix(cell["earlier"]).T:
        labels_differ = labels[left] != labels[right]
        left = left[labels_differ]
        right = right[labels_differ]
    return left, right


def _compute_cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    squared_norms = np.vecdot(vectors, vectors)
    num_chunks = len(left) * vectors.shape[1] // _EXACT_COMPONENTS + 1
    chunks = zip(np.array_split(left, num_chunks), np.array_split(right, num_chunks))
    dots = np.concatenate(
        [
            np.vecdot(vectors[left_idx], vectors[right_idx])
            for left_idx, right_idx in chunks
        ]
    )
    return dots / np.sqrt(squared_norms[left] * squared_norms[right])


def _find_component_roots(rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Find the lowest index in each row's connected component by hooking and pointer jumping."""
    roots = np.arange(rows)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _summarize_node_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each node, keyed by ``digest``."""
    roots = materialize(
        find_connected_components(
            links.selectExpr("clique as left", "reached as right")
        )
    )
    cliques = materialize(
        nodes.groupBy("clique")
        .agg(F.sum("copies").alias("size"), F.min("first_id").alias("first_id"))
        .join(roots.toDF("clique", "root"), "clique", "left")
        .withColumn("root", coalesce("root", "clique"))
    )
    component_ids = cliques.groupBy("root").agg(F.min("first_id").alias("component_id"))
    clique_components = salted_join(cliques, component_ids, "root").select(
        "clique", "size", "component_id"
    )
    return (
        salted_join(
            nodes.select("node", "clique", "digest"), clique_components, "clique"
        )
        .join(
            links.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left"
        )
        .selectExpr(
            "digest", "size - 1 + zeroifnull(linked) as n_links", "component_id"
        )
    )


def _arrow_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Lists.from_arrow(lists).values.reshape(len(lists), -1)


def _matrix_to_arrow(rows: np.ndarray) -> pa.Array:
    return Lists(rows.ravel(), np.arange(len(rows) + 1) * rows[0].size).to_arrow()
