"""Toxicity scoring with a factorization machine, which also models pairwise term interactions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lower,
    octet_length,
    xxhash64,
    zeroifnull,
)

from barwright.llm.factorization import (
    SLOT_BITS,
    FactorizationMachine,
    TrainingConfig,
    fit,
    logistic,
)
from barwright.llm.memory import release_memory
from barwright.llm.text import (
    Lists,
    TextBlock,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
)
from barwright.plans.scratch import materialize, scratch_scope

THRESHOLD = 0.7

# Word prefixes are also used as terms, so that unseen inflections of an insult still match.
STEM_BYTES = (3, 5, 7)
_TERMS_PER_WORD = 1 + len(STEM_BYTES)

# The passage length is the 95th percentile of the training text lengths.
_PASSAGE_LENGTH_QUANTILE = 0.95
_MIN_PASSAGE_BYTES = 200

# Texts that exceed this fraction of the sample's term limit are sampled last.
_OVERSIZED_FRACTION = 1 / 4


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the labelled documents and total terms in the training sample."""

    documents: int = 20_000
    terms: int = 8_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the maximum text length it can score reliably.

    Longer texts get their maximum passage score, so surrounding benign text cannot dilute it.
    Passages overlap by 50%, so adjacent words always share a passage. Scoring a long text whole
    would accumulate more weight from benign terms than any training example did.
    """

    machine: FactorizationMachine
    passage_bytes: int

    def scores(self, block: TextBlock) -> pa.Array:
        terms = _extract_terms(block)
        segment_counts = 2 * -(-np.diff(block.bounds) // self.passage_bytes)
        word_counts = terms.sizes // _TERMS_PER_WORD
        # Each passage spans two segments. An empty segment would separate adjacent words.
        segment_counts = np.maximum(np.minimum(segment_counts, word_counts), 2)
        passage_counts = segment_counts - 1
        offsets, sizes, counts = np.repeat(
            [terms.bounds[:-1], word_counts, segment_counts], passage_counts, 1
        )
        indices = concat_ranges(np.zeros_like(passage_counts), passage_counts)
        starts, ends = (
            offsets + sizes * (indices + n) // counts * _TERMS_PER_WORD for n in (0, 2)
        )
        lengths = ends - starts
        passages = Lists(
            terms.values[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
        )
        log_odds = self.machine.log_odds(passages)
        return pa.array(
            logistic(
                np.maximum.reduceat(log_odds, sizes_to_offsets(passage_counts)[:-1])
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    fitting: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the full text of the documents whose ``toxic`` label is 0 or 1.

    If the data exceeds ``limits``, the documents with the smallest id hashes are sampled.
    Oversized texts are considered last and use only the remaining term budget.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Documents
    are deduplicated by id. With no labels, every text scores 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limits.documents)
    )
    distinct_terms = apply_text_udf(
        lambda block: _extract_terms(block).as_sets().to_arrow(),
        "array<int>",
        lower("text"),
    )
    with scratch_scope():
        examples = materialize(
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .withColumns(
                {"terms": distinct_terms, "bytes": zeroifnull(octet_length("text"))}
            )
            .groupBy("draw", "toxic")
            .agg(F.max("terms").alias("terms"), F.max("bytes").alias("bytes"))
        )
        is_oversized = col("size") > limits.terms * _OVERSIZED_FRACTION
        within_budget = (
            examples.select("draw", F.size("terms").alias("size"))
            .withColumn(
                "so_far", F.sum("size").over(Window.orderBy(is_oversized, "draw"))
            )
            .where(col("so_far") <= limits.terms)
        )
        sampled_examples = examples.join(broadcast(within_budget), "draw", "left_semi")
        sample = sampled_examples.toArrow().sort_by("draw")
    release_memory()
    machine = fit(
        Lists.from_arrow(sample["terms"]), sample["toxic"].to_numpy(), fitting
    )
    release_memory()
    passage_bytes = (
        pc.quantile(sample["bytes"], _PASSAGE_LENGTH_QUANTILE)[0].as_py() or 0
    )
    return ToxicityModel(machine, max(int(passage_bytes), _MIN_PASSAGE_BYTES))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 (benign) to 1 (toxic), and the 0/1 label ``predicted``.

    The score depends only on the text. Null and empty texts score like a text with no known terms,
    and long texts get their maximum passage score. All rows, including duplicates, and all columns
    are preserved, except that existing ``score`` and ``predicted`` columns are overwritten. Empty
    input gives empty output. No shuffle is required.
    """
    scored = docs.withColumn("score", _score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts are toxic, leaving the rest unchanged."""
    return docs.where(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    return apply_text_udf(model.scores, "double", lower("text"))


def _extract_terms(block: TextBlock) -> Lists:
    """Return the hashed feature indices of each alphanumeric token and its stems."""
    starts, ends = block.alphanumeric_runs()
    words = block.hashes(starts, ends)
    stems = (
        block.hashes(starts, np.minimum(ends, starts + size)).values
        for size in STEM_BYTES
    )
    terms = (np.column_stack([words.values, *stems]) >> 64 - SLOT_BITS).astype(np.int32)
    return Lists(terms.ravel(), terms.shape[1] * words.bounds)
