"""Test the corpus pipeline end to end. A made-up word stands in for toxic content."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barwright.llm.queries import load_word_tokenizer
from tests.building import make_arrow_table, values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_row_occurrences,
    documents,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCUMENTS = [
    (n, generate_text(200, n), "en", "abc"[n % 3]) for n in range(100, 190)
]
TOXIC_DOCUMENTS = [
    (n, f"{generate_text(200, n)} zorg", "en", "a") for n in range(200, 230)
]
DUPLICATE_DOCUMENTS = [
    (300, CLEAN_DOCUMENTS[0][1].replace(" ", ""), "en", "a"),
    (301, f"{CLEAN_DOCUMENTS[1][1]} one more", "en", "b"),
]


@pytest.fixture
def folder(tmp_path):
    labels = [
        (row[0], int(row in TOXIC_DOCUMENTS))
        for row in CLEAN_DOCUMENTS + TOXIC_DOCUMENTS
    ]
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic bigint", labels),
        tmp_path / "labels.parquet",
    )
    return tmp_path


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            CLEAN_DOCUMENTS
            + TOXIC_DOCUMENTS
            + DUPLICATE_DOCUMENTS
            + EDGE_CASE_DOCUMENTS,
        )
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(folder))
    output_dir = encoded_df.inputFiles()[0].rsplit("/", 2)[0]
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)

    input_ids, nontoxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        count_row_occurrences(df, "doc_id") for df in (docs_df, *stage_dfs)
    )
    assert input_ids - nontoxic_ids == {(row[0],): 1 for row in TOXIC_DOCUMENTS}
    assert nontoxic_ids - exact_dedup_ids == {
        (300,): 1,
        (1,): 1,
        (2,): 1,
        (None,): 1,
        (6,): 2,
    }
    assert exact_dedup_ids - near_dedup_ids == {(301,): 1}
    assert mixed_ids.keys() <= near_dedup_ids.keys() and mixed_ids != near_dedup_ids
    assert all(
        count <= 3 * near_dedup_ids[doc_id] for doc_id, count in mixed_ids.items()
    )
    assert count_row_occurrences(encoded_df, "doc_id") == mixed_ids
    expected = (
        load_word_tokenizer(spark)
        .encode(CLEAN_DOCUMENTS[2][1], add_special_tokens=False)
        .ids
    )
    assert values(encoded_df.where("doc_id = 102"), "token_ids")[0] == expected


def test_empty_corpus_produces_empty_output(spark, folder):
    documents(spark, []).write.parquet(str(folder / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(folder)).collect() == []
