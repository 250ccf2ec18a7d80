"""Queries that run the corpus operators on a dataset's full tables with production settings."""

import os
from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    sha2,
    size,
    transform,
    try_sum,
    when,
)
from tokenizers import Tokenizer

from barwright.llm import bpe
from barwright.llm.clustering import cluster_embeddings
from barwright.llm.digests import compute_id_list_digests
from barwright.llm.embedding_dedup import find_near_duplicate_embeddings
from barwright.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from barwright.llm.line_dedup import drop_repeated_runs
from barwright.llm.minhash import MinHashConfig
from barwright.llm.mixing import MixtureConfig, plan_mix
from barwright.llm.near_dedup import find_near_duplicates
from barwright.llm.prefix_trie import PrefixTrie
from barwright.llm.quality import evaluate_quality
from barwright.llm.secrets import GENERIC_RULES, find_secrets
from barwright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from barwright.llm.url_filter import UrlRule, classify_urls
from barwright.llm.warc import describe_archived_pages, write_archives
from barwright.llm.warc_members import normalise_archives, read_index, read_records
from barwright.plans.scratch import create_scratch_folder, scratch_scope
from barwright.queries.dataset import path

SOURCE_MIXTURE = MixtureConfig(weights=(5, 2, 1))
STRICT_MINHASH_CONFIG = MinHashConfig(shingle_words=3, min_percent=85)
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# WARC records require a fetch timestamp, which the pages table does not have.
UNKNOWN_FETCH_TIME = datetime.fromtimestamp(0, UTC)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long runs of lines that occurred earlier, and report the removed line numbers."""
    return drop_repeated_runs(_read_documents(spark, folder))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and describe the records read by index."""
    seekable_path = f"{create_scratch_folder(spark, 'archives')}/seekable"
    with scratch_scope():
        streams_path = f"{create_scratch_folder(spark, 'archives')}/streams"
        write_archives(
            spark.read.parquet(path(folder, "pages")), streams_path, UNKNOWN_FETCH_TIME
        )
        normalise_archives(spark, streams_path, seekable_path)
    return describe_archived_pages(read_records(read_index(spark, seekable_path))).drop(
        "url"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by at least 85% Jaccard similarity of their three-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, folder), STRICT_MINHASH_CONFIG
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id as kept",
        "group_size",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights 5, 2, 1."""
    return plan_mix(_read_documents(spark, folder, "source"), SOURCE_MIXTURE).drop(
        "row_hash"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which duplicate to keep, ignoring whitespace, and add a digest of the compared text."""
    digest = sha2(remove_whitespace(col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(_read_documents(spark, folder), digest).drop(
        "row_hash"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List each text's secrets as ``kind:start:end``, with counts and a digest of generic kinds."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = load_word_tokenizer(spark)
    return compute_token_digests(
        bpe.encode(_read_documents(spark, folder), tokenizer), tokenizer
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score toxicity with a model trained without the labels of the ``held_out`` third."""
    docs = _read_documents(spark, folder)
    scored_df = score_toxicity(docs, train_toxicity_model(spark, docs, folder))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to rules mined from their results."""
    return classify_urls(spark.read.parquet(path(folder, "pages")), URL_RULES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's metrics and whether it passes length, repetition and outlier checks."""
    return evaluate_quality(_read_documents(spark, folder, "lang", "source"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's cluster and squared distance, with inertias and the centroid digest."""
    members_df, clusters_df = cluster_embeddings(
        spark.read.parquet(path(folder, "embeddings"))
    )
    global_window = Window.partitionBy()
    all_non_null = bool_and(isnotnull("inertia")).over(global_window)
    summary_df = clusters_df.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        when(all_non_null, try_sum("inertia").over(global_window)).alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined_df = members_df.join(broadcast(summary_df), "cluster", "left")
    return joined_df.select(*members_df.columns, *summary_df.columns[1:])


def embedding_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and group, linking pairs with cosine similarity >= 0.9."""
    return find_near_duplicate_embeddings(
        spark.read.parquet(path(folder, "embeddings"))
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with the SHA-256 of the ids of the conversations that end at it."""
    ends_digest = coalesce("digest", lit(sha256().hexdigest())).alias("ends_sha256")
    digests_df = compute_id_list_digests(trie.ends, "node", "conv_id")
    return trie.nodes.join(digests_df, "node", "left").select(
        *trie.nodes.columns[1:], ends_digest
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train on ``docs`` with the folder's labels, holding out a third of the ids for evaluation."""
    return train_toxicity(
        docs, spark.read.parquet(path(folder, "labels")).where(~_is_held_out())
    )


def load_word_tokenizer(spark: SparkSession, folder: str | None = None) -> Tokenizer:
    """Load the production tokenizer from ``folder``, defaulting to the local ``$TOKENIZER_DIR``."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return bpe.load_tokenizer(spark, f"{folder}/{TOKENIZER_FILE}")


def compute_token_digests(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``token_ids`` with a token count and SHA-256 digests of the ids and decoded text."""
    stats_df = encoded_df.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "ids_sha256": sha2(
                array_join(col("token_ids").cast("array<string>"), " "), 256
            ),
        }
    )
    decoded_df = bpe.decode(
        stats_df, tokenizer, lambda text: sha256(text.encode()).hexdigest()
    )
    return decoded_df.withColumnRenamed("decoded", "decoded_sha256")


def _read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(path(folder, "documents")).select(
        "doc_id", "text", *columns
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 3 <=> 1")
