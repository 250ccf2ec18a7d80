import random
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

from barwright.llm import queries
from barwright.llm.mixing import (
    MixtureConfig,
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)
from barwright.plans.sizing import MAX_GROUP_ROWS_SETTING
from tests.building import setting
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_row_occurrences,
    documents,
    make_edge_case_documents,
    words_of,
)


def compute_expected_targets(sizes, share=1):
    """Return each source's target, capping it at 3x the source size and redistributing the excess."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    targets = {}
    while weights:
        words_per_weight = (share * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        allocations = {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name]
            for name in allocations
            if allocations[name] > 3 * sizes[name]
        }
        targets |= capped or allocations
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(np.append(rng.integers(1, 500, 16), [7, 7, 7, 0]))[::-1].astype(
        float
    )
    probabilities = rng.random(len(sizes))
    trials = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    np.testing.assert_allclose(trials.sum(axis=1), probabilities.sum())
    np.testing.assert_allclose(trials @ sizes, probabilities @ sizes)
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= 2
    np.testing.assert_allclose(trials.mean(axis=0), probabilities, atol=0.05)


def test_landing_phase_selects_nearest_total():
    assert run_landing_phase(
        np.array([1, 0.6, 0.7]), np.array([5.0, 100, 90])
    ).tolist() == [1, 1, 0]


def test_redistributes_excess_from_capped_sources_and_approximates_targets(spark):
    # 13,000 words are split 5:2:1:5. Capping "B" at 300 pushes "a" over its own cap of 3,000.
    rng, rows = random.Random(0), []
    for source, remaining_words in {"B": 100, "a": 1000, "é": 5900, None: 6000}.items():
        while remaining_words:
            size = min(rng.randint(1, 30), remaining_words)
            rows.append((len(rows), "w " * size, "en", source))
            remaining_words -= size
    config = MixtureConfig((5, 2, 1), block_rows=16)
    plan_df = plan_mix(documents(spark, rows), config)
    by_source = plan_df.toPandas().fillna({"source": "~"}).groupby("source")
    targets = {"B": 300, "a": 3000, "é": 9700 / 6, "~": 5 * 9700 / 6}
    assert by_source["target"].max().to_dict() == pytest.approx(targets)
    assert by_source["taken"].sum().to_dict() == pytest.approx(targets, abs=15)
    sampling_rates = by_source["target"].max() / by_source["source_size"].max()
    np.testing.assert_allclose(
        by_source["copies"].sum(), sampling_rates * by_source.size(), atol=2
    )
    assert by_source["copies"].max().to_dict() == {"B": 3, "a": 3, "é": 1, "~": 2}

    with setting(spark, "spark.sql.shuffle.partitions", 3):
        repartitioned_plan_df = plan_mix(
            documents(spark, rows[::-1]).repartition(5), config
        )
    assert count_row_occurrences(
        repartitioned_plan_df, "doc_id", "taken"
    ) == count_row_occurrences(plan_df, "doc_id", "taken")


def test_named_weights_exclude_unlisted_sources_and_sample_duplicate_rows_separately(
    spark,
):
    rows = [(1, "x y", "en", "kept")] * 100 + [
        (2, "x y", "en", "other"),
        (3, "x y", "en", None),
    ]
    mixed_df = mix_sources(
        documents(spark, rows), MixtureConfig({"kept": 50, None: 1}, share=0.5)
    )
    assert count_row_occurrences(mixed_df, "doc_id") == {(1,): 50, (3,): 1}


@pytest.mark.parametrize("share", [2.5, 4])
def test_targets_match_reference_when_source_count_exceeds_max_group_rows(spark, share):
    rng = random.Random(1)
    source_names = [None, "", "é", *(f"{rng.random()}.example" for _ in range(300))]
    sizes = Counter({name: int(rng.paretovariate(1)) - 1 for name in source_names})
    docs_df = documents(
        spark,
        [(n, "w " * sizes[name], "en", name) for n, name in enumerate(source_names)],
    )
    with setting(spark, MAX_GROUP_ROWS_SETTING, 100):
        plan_rows = plan_mix(docs_df, MixtureConfig((5, 2, 1), share=share)).collect()
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        compute_expected_targets(sizes, share)
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    config = MixtureConfig((5, 2, 1))
    plan_df = plan_mix(docs_df, config)
    sizes = sorted(len(words_of(text)) for _, text, *_ in EDGE_CASE_DOCUMENTS)
    assert sorted(row["size"] for row in plan_df.collect()) == sizes
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    expected_df = plan_df.selectExpr(
        "doc_id", "source", "explode(array_repeat(0, int(copies)))"
    )
    assert count_row_occurrences(mixed_df, "doc_id", "source") == count_row_occurrences(
        expected_df, "doc_id", "source"
    )


def test_query_meets_source_targets_within_tolerance(spark, dataset):
    by_source = queries.source_mix(spark, dataset).toPandas().groupby("source")
    assert by_source["target"].max().sum() == pytest.approx(
        by_source["size"].sum().sum()
    )
    np.testing.assert_allclose(
        by_source["taken"].sum(), by_source["target"].max(), rtol=0.02
    )


def test_query_matches_iterative_redistribution(spark, dataset, tmp_path):
    input_records = pq.read_table(f"{dataset}/documents.parquet").to_pylist()
    rows = [(row["doc_id"], row["text"], None, row["source"]) for row in input_records]
    rows += [
        (-1, "a few words", None, "Tiny"),
        (-2, None, None, None),
        (-3, "x y", None, None),
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    targets = compute_expected_targets(sizes)

    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.source_mix(spark, str(tmp_path)).collect()
    sampled_words = Counter()
    max_doc_size = Counter()
    for row, (doc_id, text, _, source) in zip(
        sorted(actual), sorted(rows), strict=True
    ):
        assert row[:3] == (doc_id, len(words_of(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in [copies * row.size for copies in range(4)]
        sampled_words[source] += row.taken
        max_doc_size[source] = max(max_doc_size[source], row.size)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_size[source] / 2
        for source in targets
    )
