"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_hash",
        "key",
        "record",
        "kept",
        "keep_id",
        "size",
        "count",
        "copy",
        "copies",
    ),
    *(
        "node",
        "handle",
        "carried",
        "digest",
        "content",
        "doc",
        "lines",
        "removed",
        "words",
        "x",
    ),
    *(
        "block",
        "shard",
        "group",
        "score",
        "toxic",
        "host",
        "verdict",
        "payload",
        "sifted",
        "a.b",
    ),
    *(
        "vector",
        "planes",
        "cluster",
        "distance",
        "clique",
        "level",
        "place",
        "closes",
        "depth",
    ),
)


def generate_text(num_words: int, seed: int, line_words: int = 12) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "re", "tu", "sa", "no", "vi", "pe", "dö"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = (
        words[start : start + line_words] for start in range(0, num_words, line_words)
    )
    return "\n".join(map(" ".join, lines))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls in every column, blank and very long texts, duplicate rows, and a duplicate id.
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\v\f", "en", None),
    (None, generate_text(60, 1), None, None),
    (None, None, None, None),
    (4, generate_text(60_000, 2), "en", "b"),
    (5, "ÿ" * 50_000, "de", "b"),
    *[(6, generate_text(70, 3), "en", "a")] * 3,
    (7, generate_text(80, 4), "en", "a"),
    (7, "Ünï\u00a0cödé \U0001f600\x00 \u2028 İΣ\x85x", "fr", "é"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def make_embedding_table(rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_embedding_table(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, converting lists to tuples so that rows are hashable."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.select(*columns).collect()
    )
