import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from barwright.llm import rows
from tests.building import values
from tests.llm.corpus import count_row_occurrences, documents


def test_nearly_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(rows, "SIEVE_WORDS", 4)
    candidates_df = rows.with_bloom_filter_flag(
        spark.range(1000), spark.range(0, 1000, 10), "id"
    ).where("sifted")
    assert set(range(0, 1000, 10)) < set(values(candidates_df, "id")) < set(range(1000))


@pytest.mark.parametrize("keys", [0, 20, 100])
def test_join_few_matches_left_join_for_any_lookup_size(spark, monkeypatch, keys):
    monkeypatch.setattr(rows, "SIEVE_WORDS", 1)
    left_df = spark.range(200)
    lookup_df = spark.range(keys).withColumn("twice", col("id") * 2)
    actual = values(rows.join_few(left_df, lookup_df, "id"), "id", "twice")
    assert actual == [(n, 2 * n if n < keys else None) for n in range(200)]


def test_replicate_rows_preserves_total_copy_count_for_duplicates(spark):
    docs = documents(spark, [*[(1, "x")] * 3, (1, "x", "en"), (None, None), (None, "")])
    decisions = rows.materialize_with_row_ids(rows.select_with_row_hash(docs, "lang"))
    first_row_id = (
        decisions.where("text = 'x' and lang is null").agg(F.min("row")).first()[0]
    )
    copy_count = expr(
        f"if(row = {first_row_id}, 3, if(lang = 'en' or text = '', 0, 2))"
    )
    replicated_df = rows.replicate_rows(docs, decisions, copy_count)
    assert count_row_occurrences(replicated_df, "doc_id", "text", "lang") == {
        (1, "x", None): 7,
        (None, None, None): 2,
    }


def test_explode_copies_assigns_contiguous_indices_for_large_counts(spark):
    copies = rows.explode_copies(spark.range(250_001, 250_002), "id")
    assert copies.selectExpr("count(distinct copy)", "max(copy)").first() == (
        250_001,
        250_000,
    )
