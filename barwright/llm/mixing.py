"""Mix sources to target weights using cube method balanced sampling (Deville and Tillé, 2004)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from barwright.llm.rows import select_with_row_hash, explode_copies, replicate_rows
from barwright.llm.text import word_count
from barwright.plans.joins import lookup_join
from barwright.plans.ranks import with_row_numbers
from barwright.plans.scratch import materialize
from barwright.plans.sizing import measure_groups

# The flight phase preserves document and word totals, so at most two probabilities stay fractional.
_CONSTRAINTS = 2

# A source's final flight phase stops at this many undecided documents, since more options let the
# landing phase get closer to the target.
_LANDING_DOCUMENTS = 10
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixtureConfig:
    """Parameters for allocating a word budget across sources.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code point order, nulls last. The mix contains ``share``
    times the corpus word count and at most ``max_copies`` copies of any document. Each task
    balances about ``block_rows`` documents at a time.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    block_rows: int = 4096

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "a mixture needs weights and a share of 0 or more, and 1 copy or more"
            )
        if self.block_rows <= 2 * _CONSTRAINTS:
            raise ValueError(f"block_rows must exceed {2 * _CONSTRAINTS}")


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many copies of each document to sample. ``docs`` must also have a ``source``.

    Returns one row per input row: ``doc_id``, ``size`` (word count), ``source_size``, ``target``
    (the source's target word count), ``taken``, ``copies``, ``source`` and ``row_hash``. Targets
    are capped at ``max_copies`` times the source's size, and the excess is redistributed to the
    other sources by weight. Documents are never split, and each source's word count is within half
    a document of its target. The result depends on the rows and the seed, not on partitioning.

    A null source is treated as its own source. Null and blank texts have size 0 and are sampled at
    their source's rate. Duplicate rows are sampled independently. Other columns are ignored, and
    empty input produces an empty result.

    The integer part of a source's sampling rate gives each document's guaranteed copies, and the
    fractional part is the inclusion probability of one more. The flight phase resolves all but two
    probabilities per block. Undecided documents are regrouped into fewer blocks and the process
    repeats, until the landing phase rounds the last few of each source.
    """
    sized_docs = select_with_row_hash(
        docs, col("source").cast("string").alias("source")
    ).select(
        "doc_id",
        "row_hash",
        struct("source").alias("stratum"),
        word_count(col("text")).alias("size"),
        expr("xxhash64(doc_id, text, if(doc_id is null, row_hash, null)) as draw"),
    )
    distinct_docs = materialize(sized_docs.groupBy(*sized_docs.columns).count())
    sources = _compute_source_targets(distinct_docs, config)
    sampling_units = lookup_join(
        explode_copies(distinct_docs, "count"), sources, "stratum"
    ).selectExpr(
        *("doc_id", "row_hash", "stratum", "size", "source_size", "target"),
        f"xxhash64(draw, copy, {config.seed}) as draw",
        f"ceil(documents / {config.block_rows}) as blocks",
        "floor(rate) as sure",
        "rate - floor(rate) as chance",
    )
    return _round_inclusion_probabilities(sampling_units, config.block_rows).selectExpr(
        *("doc_id", "size", "source_size", "target"),
        "size * (sure + bigint(chance)) as taken",
        "sure + bigint(chance) as copies",
        "stratum.source",
        "row_hash",
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`plan_mix` samples it."""
    return replicate_rows(docs, plan_mix(docs, config), col("copies"))


def _compute_source_targets(
    distinct_docs: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return one row per source with its ``target`` words and ``rate`` in copies per document."""
    totals = expr("sum(size * count) as source_size"), F.sum("count").alias("documents")
    sources = materialize(distinct_docs.groupBy("stratum").agg(*totals))
    cap = col("source_size") * config.max_copies
    sources = materialize(_with_source_weights(sources, config).withColumn("cap", cap))
    target = least(
        "cap", col("weight") * _solve_words_per_weight(sources, config.share)
    )
    rate = zeroifnull(try_divide(target, "source_size"))
    return sources.withColumns({"target": target, "rate": rate})


def _with_source_weights(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's ``weight``, numbering sources by range if they do not fit in one task."""
    source = col("stratum.source")
    if isinstance(config.weights, Mapping):
        cases = (
            when(source.eqNullSafe(name), float(w))
            for name, w in config.weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    single_group = sources.withColumn("corpus", lit(0))
    ordering = {"place": [source.isNull(), source]}
    numbered = with_row_numbers(
        single_group, measure_groups(single_group, "corpus"), ordering
    )
    weight_index = (col("place") - 1) % len(config.weights)
    weight = lit([float(weight) for weight in config.weights])[weight_index]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for the words per unit of weight after redistributing the excess of capped sources.

    Each iteration assumes that no further source reaches its cap. This is Newton's method on a
    concave piecewise linear function, so it converges in a few iterations. Each iteration collects
    integer totals, one row per distinct weight, so the result is independent of summation order.
    """
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= col("cap")
        aggregations = (
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, col("cap")).otherwise(0)).alias("given"),
            count_if(~is_capped).alias("uncapped"),
        )
        rows = sources.groupBy("weight").agg(*aggregations).collect()
        remaining_words = share * sum(row.words for row in rows) - sum(
            row.given for row in rows
        )
        remaining_weight = math.fsum(row.weight * row.uncapped for row in rows)
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight


def _round_inclusion_probabilities(
    sampling_units: DataFrame, block_rows: int
) -> DataFrame:
    """Round every ``chance`` to 0 or 1, splitting each source into ``blocks`` groups."""
    with_blocks = sampling_units.withColumn("block", pmod("draw", "blocks"))
    balanced = materialize(
        with_blocks.groupBy("stratum", "block").applyInArrow(
            _balance_block, with_blocks.schema
        )
    )
    is_decided = col("chance").isin(0.0, 1.0)
    undecided = balanced.where(~is_decided)
    if undecided.isEmpty():
        return balanced
    regrouped = undecided.withColumn(
        "blocks", ceil(col("blocks") * _CONSTRAINTS / block_rows)
    )
    return balanced.where(is_decided).unionByName(
        _round_inclusion_probabilities(regrouped, block_rows)
    )


def _balance_block(block: pa.Table) -> pa.Table:
    block = block.sort_by(
        [(name, "ascending") for name in ("size", "draw", "row_hash")]
    )
    sizes = block["size"].to_numpy().astype(float)
    rng = np.random.default_rng(block["draw"].to_numpy().view(np.uint64).sum())
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(
            run_flight_phase(
                block["chance"].to_numpy(), sizes, rng, _LANDING_DOCUMENTS
            ),
            sizes,
        )
    else:
        probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    column_index = block.schema.get_field_index("chance")
    return block.set_column(
        column_index, block.schema.field(column_index), pa.array(probs)
    )


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = _CONSTRAINTS,
) -> np.ndarray:
    """Randomly round inclusion probabilities until at most ``max_undecided`` remain fractional.

    Preserves their sum, their size-weighted sum and the expected value of each. ``sizes`` must be
    sorted ascending. Each step moves three adjacent probabilities in the direction that preserves
    both totals, until one reaches 0 or 1. Long documents are processed last, since only other long
    documents can offset them.
    """
    probs = probs.copy()
    undecided = np.arange(len(probs))
    while True:
        rounded = np.rint(probs[undecided])
        is_decided = np.abs(probs[undecided] - rounded) < _TOLERANCE
        probs[undecided[is_decided]] = np.abs(rounded[is_decided])
        undecided = undecided[~is_decided]
        if len(undecided) <= max_undecided:
            return probs
        triples = undecided[: 3 * max(len(undecided) // 6, 1)].reshape(-1, 3)
        direction = np.cross(np.ones(3), sizes[triples])
        direction[~direction.any(axis=1)] = (1, -1, 0)
        slack = np.where(direction > 0, 1 - probs[triples], probs[triples])
        with np.errstate(divide="ignore"):
            forward_step = (slack / np.abs(direction)).min(axis=1)
            backward_step = ((1 - slack) / np.abs(direction)).min(axis=1)
        is_forward = (
            rng.random(len(triples)) * (forward_step + backward_step) < backward_step
        )
        probs[triples] += (
            np.where(is_forward, forward_step, -backward_step)[:, None] * direction
        )


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Try every rounding of the fractional probabilities and pick the lowest word count error.

    The document count may change by less than two, the same bound as after a full flight phase.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    roundings = roundings[
        np.abs(roundings.sum(axis=1) - probs[undecided].sum()) < _CONSTRAINTS
    ]
    rounded = probs.copy()
    rounded[undecided] = roundings[
        np.abs((roundings - probs[undecided]) @ sizes[undecided]).argmin()
    ]
    return rounded
