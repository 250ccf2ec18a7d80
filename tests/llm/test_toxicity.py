"""Test toxicity classification. All insults and group names in this module are made up."""

import math
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from barwright.llm import queries, toxicity
from barwright.llm.factorization import FactorizationMachine, TrainingConfig
from barwright.llm.text import TextBlock
from barwright.llm.toxicity import (
    SampleLimits,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.building import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents,
    generate_text,
    make_documents_from_texts,
)

LABELS_SCHEMA = "doc_id bigint, toxic bigint"


@pytest.fixture(scope="module")
def paired(spark):
    """Return documents with XOR labels: each of two words is toxic with only one of two groups."""
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(1000):
        word = rng.choice(["Zorg", "blarp"])
        group = rng.choice(["quux", "fnord"])
        texts.append(f"{word} {generate_text(25, doc_id)} {group}!")
        labels.append((doc_id, int((word == "Zorg") == (group == "quux"))))
    return make_documents_from_texts(spark, texts), make_df(
        spark, LABELS_SCHEMA, labels
    )


def test_learns_term_interactions_where_linear_model_fails(paired):
    docs, labels = paired

    def evaluate_accuracy(num_factors: int) -> float:
        model = train_toxicity(
            docs, labels.where("doc_id < 700"), fitting=TrainingConfig(num_factors)
        )
        scored_df = score_toxicity(docs, model).join(
            labels.where("doc_id >= 700"), "doc_id"
        )
        return scored_df.selectExpr("avg(int(predicted = toxic))").first()[0]

    assert evaluate_accuracy(8) > 0.95
    assert evaluate_accuracy(0) < 0.65


def test_learns_interaction_between_rare_individually_neutral_terms(spark):
    rng = random.Random(1)
    filler_words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(3000)]

    def make_padded_texts(suffix_counts: dict[str, int]) -> list[str]:
        suffixes = (
            suffix for suffix, count in suffix_counts.items() for _ in range(count)
        )
        return [
            " ".join([*rng.choices(filler_words, k=150), suffix]) for suffix in suffixes
        ]

    # One text in nine is toxic, both overall and among texts containing either word of the pair.
    toxic_texts = make_padded_texts({"zorg": 375, "wuxxle quy": 15})
    texts = toxic_texts + make_padded_texts({"": 3000, "wuxxle": 120, "quy": 120})
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    model = train_toxicity(make_documents_from_texts(spark, texts), labels)
    test_docs = make_documents_from_texts(
        spark, make_padded_texts({"quy and wuxxle": 50, "wuxxle": 50, "quy": 50})
    )
    predicted = values(score_toxicity(test_docs, model), "predicted", by=["doc_id"])
    assert sum(predicted[:50]) >= 48 and sum(predicted[50:]) <= 2


def test_tokenizer_splits_on_unicode_punctuation_and_whitespace():
    delimited_words = [
        "“zörg”",
        "«zörg»",
        "„zörg“",
        "¡zörg!",
        "\u00a0zörg\u3000",
        "—zörg…\U0001f620",
    ]
    terms = toxicity._extract_terms(
        TextBlock.of(pa.array([*delimited_words, "zörg", "zo\u0308rg漢"]))
    )
    assert terms.sizes.tolist() == [4] * 8
    assert len(np.unique(terms.values.reshape(-1, 4), axis=0)) == 2


def test_query_scores_match_brute_force_factorization_machine(spark, paired, tmp_path):
    for name, df in zip(("documents", "labels"), paired):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    model = queries.train_toxicity_model(spark, paired[0], str(tmp_path))
    machine = model.machine
    texts = values(paired[0], "text", by=["doc_id"])
    params_by_term = dict(
        zip(machine.terms.tolist(), zip(machine.weights, machine.factors))
    )

    def compute_logit(words: list[str]) -> float:
        term_ids = set(
            toxicity._extract_terms(TextBlock.of(pa.array(words))).values.tolist()
        )
        term_params = [
            params_by_term[term_id] for term_id in term_ids if term_id in params_by_term
        ]
        interaction_sum = sum(
            left @ right for (_, left), (_, right) in combinations(term_params, 2)
        )
        return machine.bias + sum(weight for weight, _ in term_params) + interaction_sum

    for row in queries.toxicity_scores(spark, str(tmp_path)).collect():
        words = re.findall(r"\w+", texts[row.doc_id].lower())
        num_half_passages = 2 * math.ceil(
            len(texts[row.doc_id].encode()) / model.passage_bytes
        )
        boundaries = [
            len(words) * i // num_half_passages for i in range(num_half_passages + 1)
        ]
        max_logit = max(
            compute_logit(words[start:end])
            for start, end in zip(boundaries, boundaries[2:])
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-max_logit)))


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_dataset
):
    labels = spark.read.parquet(f"{large_dataset}/labels.parquet")
    scored_pdf = (
        queries.toxicity_scores(spark, large_dataset)
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    folds = scored_pdf["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3
    )
    assert scored_pdf["held_out"].equals(folds == 1)
    assert (scored_pdf["predicted"] == (scored_pdf["score"] >= 0.7)).all()
    positive_rate_by_label = (
        scored_pdf[scored_pdf["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, paired, tmp_path):
    docs, labels = paired
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    models = []
    for name, df in {
        "true": labels,
        "flipped": labels.withColumn("toxic", flipped_label),
    }.items():
        df.write.parquet(str(tmp_path / name / "labels.parquet"))
        models.append(queries.train_toxicity_model(spark, docs, str(tmp_path / name)))
    assert (
        models[0].machine.factors.tolist() == models[1].machine.factors.tolist() != []
    )


@pytest.mark.parametrize("bound", [SampleLimits(documents=40), SampleLimits(terms=900)])
def test_training_respects_sample_limits(paired, monkeypatch, bound):
    monkeypatch.setattr(toxicity, "fit", lambda documents, labels, fitting: documents)
    sample = train_toxicity(*paired, bound).machine
    assert (
        10 < len(sample.sizes) <= bound.documents and len(sample.values) <= bound.terms
    )


def test_oversized_documents_do_not_stop_sampling_early(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda documents, labels, fitting: documents)
    docs = make_documents_from_texts(
        spark,
        [generate_text(5000 if doc_id % 2 else 5, doc_id) for doc_id in range(40)],
    )
    labels = make_df(spark, LABELS_SCHEMA, [(doc_id, 0) for doc_id in range(40)])
    assert (
        len(train_toxicity(docs, labels, SampleLimits(terms=900)).machine.sizes) == 20
    )


def test_long_documents_are_flagged_only_when_they_contain_an_insult(spark):
    docs = make_documents_from_texts(
        spark,
        [generate_text(100, doc_id) + " zorg" * (doc_id % 2) for doc_id in range(200)],
    )
    model = train_toxicity(
        docs, make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(200)])
    )
    long_docs = make_documents_from_texts(
        spark, [generate_text(50_000, -1), f"{generate_text(50_000, -1)} zorg"]
    )
    assert values(score_toxicity(long_docs, model), "predicted", by=["doc_id"]) == [
        0,
        1,
    ]


@pytest.mark.parametrize(
    "filler", ["calm", "c" * 500], ids=["short words", "long words"]
)
def test_toxic_pair_score_is_independent_of_position_in_long_text(filler):
    terms = np.unique(
        toxicity._extract_terms(TextBlock.of(pa.array(["zog qux"]))).values
    )
    machine = FactorizationMachine(terms, -6.0, np.zeros(2), np.full((2, 1), 3.0))
    model = toxicity.ToxicityModel(machine, passage_bytes=200)
    toxic_texts = [
        f"{filler} " * n + "zog qux" + f" {filler}" * (360 - n) for n in range(361)
    ]
    block = TextBlock.of(pa.array(["zog qux", f"{filler} zog " * 360, *toxic_texts]))
    pair_score, non_toxic_score, *padded_scores = model.scores(block).to_pylist()
    assert pair_score > 0.95 and non_toxic_score < 0.01
    assert padded_scores == pytest.approx([pair_score] * len(toxic_texts))


def test_handles_edge_case_documents_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(None, 1), (1, None), (2, 0), (4, 0), (6, 0), (6, 1), (7, 1)],
    )
    model = train_toxicity(docs, labels)
    scores = values(score_toxicity(docs, model), "score", by=["text"])
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert len(set(scores[:4])) == 1
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.dtypes == docs.dtypes and non_toxic_df.count() == sum(
        score < 0.7 for score in scores
    )
    untrained_model = train_toxicity(docs, make_df(spark, LABELS_SCHEMA, []))
    assert set(values(score_toxicity(docs, untrained_model), "score", "predicted")) == {
        (0.5, 0)
    }
