"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a Spark session, the previous stage's output and the dataset directory. All but
the last return input rows unmodified and preserve every column, regardless of its name. Null text
is treated as empty, null and duplicate ids are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from barwright.llm import bpe
from barwright.llm.exact_dedup import drop_exact_duplicates
from barwright.llm.mixing import mix_sources
from barwright.llm.near_dedup import drop_near_duplicates
from barwright.llm.queries import (
    SOURCE_MIXTURE,
    compute_token_digests,
    train_toxicity_model,
    load_word_tokenizer,
)
from barwright.llm.toxicity import drop_toxic
from barwright.plans.scratch import materialize, create_scratch_folder, scratch_scope
from barwright.queries.dataset import path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the dataset's labels and drop documents scoring 0.7 or higher."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping the longest text, then the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles).

    Documents without words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights, null source included."""
    return mix_sources(docs, SOURCE_MIXTURE)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, token count, and digests of the ids and decoded text."""
    tokenizer = load_word_tokenizer(spark)
    tokens_dir = create_scratch_folder(spark, "tokens")
    # Materializing the token ids lets each task run one Python worker at a time instead of two.
    with scratch_scope():
        with_row_ids = bpe.encode(docs, tokenizer).withColumn(
            "row", monotonically_increasing_id()
        )
        encoded = materialize(with_row_ids, tokens_dir)
    digests = compute_token_digests(encoded.drop("doc_id"), tokenizer)
    return encoded.join(digests.hint("shuffle_hash"), "row").drop("row")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the cluster's shared directory, so losing an
    executor only causes recomputation within the current stage.
    """
    output_dir = create_scratch_folder(spark, "corpus")
    docs = spark.read.parquet(path(sf_dir, "documents"))
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
