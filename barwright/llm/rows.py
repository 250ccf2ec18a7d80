"""Helpers to compute per-document decisions on narrow rows and join them back to the full rows.

Ids may be null or duplicated, so decisions are keyed by ``doc_id`` and ``row_hash``, a hash of all
columns. Rows that match on both are identical and interchangeable.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from barwright.plans.joins import salted_join
from barwright.plans.scratch import materialize, create_scratch_folder

# The Bloom filter has at most this many rows of two integers, regardless of the number of keys.
SIEVE_WORDS = 2**20

_MAX_SEQUENCE = 100_000
_MAX_BUCKETS = 100_000


def select_with_row_hash(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``doc_id``, ``row_hash`` and ``text``, followed by ``columns``."""
    text = col("text").cast("string")
    metadata_json = to_json(struct("*").withField("text", text.isNull()))
    row_hash = xxhash64(text, metadata_json).alias("row_hash")
    return docs.select("doc_id", row_hash, text.alias("text"), *columns)


def materialize_with_row_ids(rows: DataFrame) -> DataFrame:
    """Materialize narrow ``rows`` with a unique ``row`` id that is stable across later reads."""
    return materialize(rows.withColumn("row", monotonically_increasing_id()))


def materialize_by_block(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` bucketed by ``block``, so grouping or joining on it needs no shuffle."""
    spark = rows.sparkSession
    table_name = f"barwright_blocks_{uuid.uuid4().hex}"
    path = f"{create_scratch_folder(spark, 'blocks')}/table"
    n_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS)
    rows.write.bucketBy(n_buckets, "block").saveAsTable(
        table_name, "parquet", path=path
    )
    bucketed_df = spark.table(table_name)
    # The table is external, so dropping it only removes the catalog entry.
    spark.sql(f"drop table {table_name}")
    return bucketed_df


def with_representatives(rows: DataFrame, group: str, *order_by: Column) -> DataFrame:
    """Pick a representative row per ``group``, and add ``keep_id``, ``group_size`` and ``kept``.

    The representative sorts first by ``order_by``, then by id. A row with a null group is treated
    as a singleton. ``rows`` must have ``doc_id``, ``row_hash`` and ``row``, and be cheap to rescan.
    """
    sort_key = struct(
        *order_by, isnull("doc_id").alias("unnamed"), "doc_id", "row_hash", "row"
    )
    members_df = rows.where(col(group).isNotNull())
    representatives_df = members_df.groupBy(group).agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("size")
    )
    joined_df = salted_join(
        members_df, materialize(representatives_df), group
    ).selectExpr(
        *rows.columns,
        "keeper.doc_id as keep_id",
        "size as group_size",
        "keeper.row = row as kept",
    )
    singletons_df = rows.where(isnull(group)).selectExpr(
        "*", "doc_id as keep_id", "1L as group_size", "true as kept"
    )
    return joined_df.unionByName(singletons_df)


def replicate_rows(
    docs: DataFrame, decisions_df: DataFrame, copies: Column
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` value in ``decisions_df``; zero drops the row.

    Only counts other than one are joined, so little text is shuffled when few rows change.
    """
    join_key = struct("doc_id", "row_hash").alias("key")
    changes_df = materialize(
        decisions_df.groupBy(join_key)
        .agg(F.sum(copies.cast("long")).alias("copies"), F.count("*").alias("rows"))
        .where("copies != rows")
        .selectExpr("key", "int(copies div rows) as each", "copies % rows as extra")
    )
    records_df = select_with_row_hash(docs, struct("*").alias("record")).select(
        join_key, "record"
    )
    replicated_df = join_few(records_df, changes_df, "key").selectExpr(
        "record", "explode(array_repeat(0, coalesce(each, 1)))"
    )
    # Identical rows are indistinguishable, so split copies evenly and give one row the remainder.
    remainders_df = changes_df.where("extra > 0")
    if remainders_df.isEmpty():
        return replicated_df.select("record.*")
    extra_df = explode_copies(
        records_df.join(remainders_df, "key").dropDuplicates(["key"]), "extra"
    )
    return (
        replicated_df.select("record")
        .union(extra_df.select("record"))
        .select("record.*")
    )


def explode_copies(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row ``count`` times (must be at least 1), adding a zero-based ``copy`` index."""
    chunk_end = f"least(copy + {_MAX_SEQUENCE}, {count}) - 1"
    return rows.withColumn(
        "copy", expr(f"explode(sequence(0L, {count} - 1, {_MAX_SEQUENCE}L))")
    ).withColumn("copy", expr(f"explode(sequence(copy, {chunk_end}))"))


def with_bloom_filter_flag(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add a ``sifted`` flag that is true for ``rows`` whose ``key`` may be in ``keys``.

    The keys are hashed into a fixed-size Bloom filter, so ``rows`` is not shuffled and the
    broadcast size is bounded. False positives increase as it fills; there are no false negatives.
    """
    bit_index = f"pmod(xxhash64({key}), {64 * SIEVE_WORDS})"
    word_index = expr(f"{bit_index} div 64")
    bit_mask = expr(f"shiftleft(1L, int({bit_index} % 64))")
    bloom_df = keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    return (
        rows.join(broadcast(bloom_df), word_index == col("sieve_word"), "left")
        .withColumn("sifted", coalesce("sieve_bits", lit(0)).bitwiseAND(bit_mask) != 0)
        .drop("sieve_word", "sieve_bits")
    )


def join_few(wide: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Left join ``wide`` to the materialized ``few``, shuffling only the rows that may match.

    The other rows come from a second scan, which does not pay off once the keys would saturate the
    Bloom filter. That case uses a sort-merge join, since a hash table could not spill to disk.
    """
    n_keys = few.count()
    if not n_keys:
        return wide.join(few.limit(0), key, "left")
    if n_keys > 64 * SIEVE_WORDS:
        return wide.join(few.hint("merge"), key, "left")
    flagged_df = with_bloom_filter_flag(wide, few, key)
    joined_df = flagged_df.where("sifted").join(few.hint("shuffle_hash"), key, "left")
    return joined_df.unionByName(
        flagged_df.where("not sifted"), allowMissingColumns=True
    ).drop("sifted")


def filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """The stored ``rows`` whose ``key`` occurs more than once."""
    duplicate_keys_df = materialize(
        rows.groupBy(key).count().where("count > 1").select(key)
    )
    candidates_df = (
        with_bloom_filter_flag(rows, duplicate_keys_df, key)
        .where("sifted")
        .drop("sifted")
    )
    return salted_join(candidates_df, duplicate_keys_df, key, "inner", sized_like=rows)
