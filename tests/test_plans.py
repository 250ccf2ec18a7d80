"""Test that plans which split skewed keys match unsplit results and keep partitions small."""

import random
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import broadcast, col, spark_partition_id

from barwright.plans.components import find_connected_components
from barwright.plans.joins import lookup_join
from barwright.plans.ranks import bisect, with_average_ranks, with_row_numbers
from barwright.plans.scratch import (
    caching,
    materialize,
    create_scratch_folder,
    scratch_scope,
    run_concurrently,
)
from barwright.plans.series import RollingMax, RollingSum, Series
from barwright.plans.sizing import MAX_BLOCKS, Groups, is_small, measure_groups
from barwright.queries import indicators, rankings, regimes
from barwright.sources.storage import Location
from tests.building import make_df, setting, override_skew_threshold, values

STEPS_SCHEMA = "key string, step bigint, value double"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with one hot key, where about half of each key's rows share one value."""
    rng = random.Random(0)
    group_sizes = {"hot": 3000, "warm": 250, "cold": 30, "lone": 1}
    rows = [
        (key, step, float(rng.choice([7, rng.randint(-50, 50)])))
        for key, size in group_sizes.items()
        for step in range(size)
    ]
    rng.shuffle(rows)
    return make_df(spark, STEPS_SCHEMA, rows)


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(["key", "step"], ignore_index=True)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_rows(spark, df) -> int:
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        rows_with_partition_id = df.select(spark_partition_id(), "*").collect()
    return max(Counter(row[0] for row in rows_with_partition_id).values())


def test_detects_hot_key_in_large_table_with_default_config(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, 0, id % 5000) as key")
    assert not is_small(df)
    assert values(measure_groups(df, "key").oversized, "key") == [0]
    assert measure_groups(df.where("key > 0"), "key").fit


def test_highly_compressed_large_table_is_not_classified_as_small(spark):
    duplicates_df = materialize(spark.range(5_000_000).selectExpr("'hot' as key"))
    assert len(Location(spark, duplicates_df.inputFiles()[0]).read()) < 10_000
    assert not is_small(duplicates_df) and not measure_groups(duplicates_df, "key").fit
    assert is_small(materialize(duplicates_df.limit(1000)))


def test_chunked_windows_match_unchunked_reference(spark, skewed):
    with override_skew_threshold(spark, 200):
        series = Series.of(
            skewed, measure_groups(skewed, "key"), ["step"], before=70, after=3
        )
    chunk_sizes_df = series.rows.groupBy(*series.partition).count()
    assert max(values(chunk_sizes_df, "count")) <= 200

    is_increase = col("value") > series.lag("value")
    series = series.with_columns(ahead=series.lead("value", 3), rises=is_increase)
    series = series.with_rolling(
        total=RollingSum("value", 71), peak=RollingMax("value", 23)
    )
    result_pdf = to_sorted_pandas(series.number_runs("run", starts="rises"))
    values_by_key = to_sorted_pandas(skewed).groupby("key")["value"]
    expected = {
        "session_index": values_by_key.cumcount(),
        "ahead": values_by_key.shift(-3),
        "total": values_by_key.rolling(71).sum().droplevel(0),
        "peak": values_by_key.rolling(23).max().droplevel(0),
        "run": values_by_key.transform(lambda group: (group.diff() > 0).cumsum()),
    }
    pd.testing.assert_frame_equal(
        result_pdf[list(expected)], pd.DataFrame(expected), check_exact=True
    )


def test_duplicate_rows_are_split_across_chunks(spark):
    df = make_df(
        spark, STEPS_SCHEMA, [("a", 0, 5.0), *[("a", 1, 1.0)] * 1000, ("a", 2, 7.0)]
    )
    with override_skew_threshold(spark, 200):
        series = Series.of(df, measure_groups(df, "key"), ["step"], before=2, after=1)
    assert max(values(series.rows.groupBy(*series.partition).count(), "count")) <= 200
    totals_df = series.with_rolling(total=RollingSum("value", 3)).result()
    assert values(totals_df, "total", by=["session_index"]) == [
        None,
        None,
        7,
        *[3] * 998,
        9,
    ]


def test_rolling_sum_keeps_precision_after_extreme_value(spark):
    numbers = [1.0, 2.0, 1e30, 3.0, 1e300, 4.0, 5.0, 6.0]
    df = make_df(spark, STEPS_SCHEMA, [("a", *pair) for pair in enumerate(numbers)])
    series = Series.of(df, Groups(("key",)), ["step"]).with_rolling(
        total=RollingSum("value", 2)
    )
    totals = values(series.result(), "total", by=["step"])
    assert totals == [None, 3, 1e30, 1e30, 1e300, 1e300, 9, 11]


def test_rolling_sum_keeps_precision_after_multiple_extreme_values_in_one_window(spark):
    numbers = [1e300, 1e40, 3e40, 2.0**60, 1.0, 1e40, 2e40]
    df = make_df(spark, STEPS_SCHEMA, [("a", *pair) for pair in enumerate(numbers)])
    series = Series.of(df, Groups(("key",)), ["step"]).with_rolling(
        total=RollingSum("value", 2)
    )
    expected = [
        None,
        *(previous + current for previous, current in zip(numbers, numbers[1:])),
    ]
    assert values(series.result(), "total", by=["step"]) == expected


def test_split_ranks_match_unsplit_reference_and_spread_ties_across_partitions(
    spark, skewed
):
    with override_skew_threshold(spark, 200):
        groups = measure_groups(skewed, "key")
    ranked_df = with_average_ranks(skewed, groups, {"average": "value"})
    with setting(spark, "spark.sql.shuffle.partitions", 64):
        assert get_max_partition_rows(spark, ranked_df) < 700

    result_pdf = to_sorted_pandas(
        with_row_numbers(ranked_df, groups, {"number": [-col("value"), "step"]})
    )
    values_by_key = to_sorted_pandas(skewed).groupby("key")["value"]
    assert result_pdf["average"].tolist() == values_by_key.rank().tolist()
    assert (
        result_pdf["number"].tolist()
        == values_by_key.rank(method="first", ascending=False).tolist()
    )
    assert result_pdf["group_rows"].tolist() == values_by_key.transform("size").tolist()


def test_split_ranks_of_multiple_columns_share_one_ranking_shuffle(spark, skewed):
    with override_skew_threshold(spark, 200):
        groups = measure_groups(skewed, "key")
    plan = get_physical_plan(
        with_average_ranks(skewed, groups, {"one": "value", "two": "step"})
    )
    assert len(re.findall(r"Exchange hashpartitioning\(_block", plan)) == 1


def test_bisect_over_max_boundaries_can_be_planned_and_used_as_join_key(spark, skewed):
    boundaries_df = materialize(
        spark.range(1).selectExpr("'hot' as key", f"sequence(1, {MAX_BLOCKS}) cuts")
    )
    df = materialize(skewed).join(broadcast(boundaries_df), "key")
    bucketed_df = bisect(df, {"id": ("cuts", "<= 100 * step")}, MAX_BLOCKS).select(
        "id", "step"
    )
    joined_df = bucketed_df.join(spark.range(0, 1000, 300), "id")
    assert values(joined_df, "step") == [0, 3, 6, 9]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark, "key string, name string", [("hot", "H"), ("cold", "C"), ("unused", "U")]
    )
    facts_df = skewed.replace("warm", None, "key")
    with override_skew_threshold(spark, 200), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        joined_df = lookup_join(facts_df, lookup_df, "key", how)
        assert get_max_partition_rows(spark, joined_df) < 2000
    assert Counter(joined_df.collect()) == Counter(
        facts_df.join(lookup_df, "key", how).collect()
    )


def test_connected_components_of_permuted_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((105, leaf) for leaf in range(100, 110)),
        (7, 7),
        (500, 500),
    ]
    roots = dict(
        find_connected_components(
            make_df(spark, "left bigint, right bigint", edges)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 110), 100)


def test_materialize_writes_to_checkpoint_dir(spark, skewed):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    assert all(
        f"{checkpoint_dir}/barwright-" in file
        for file in materialize(skewed).inputFiles()
    )


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    unscoped_dir = create_scratch_folder(spark, "test")
    with scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, [lambda: create_scratch_folder(spark, "test")]
        )
    assert (
        Location(spark, unscoped_dir).exists()
        and not Location(spark, scoped_dir).exists()
    )


def test_cached_dataframes_are_unpersisted_on_failure(spark, skewed):
    with pytest.raises(ZeroDivisionError), caching() as cache:
        run_concurrently(spark, [cache(skewed).count, lambda: 1 / 0])
    assert not skewed.storageLevel.useMemory


def test_ranking_uses_two_shuffles_and_no_python_udfs(spark, dataset):
    plan = get_physical_plan(rankings.ranking_by_market(spark, dataset))
    assert len(re.findall(r"\bExchange ", plan)) == 2
    assert "Python" not in plan and "SinglePartition" not in plan


def test_momentum_factors_share_one_sort_and_two_window_passes(spark, dataset):
    plan = get_physical_plan(indicators.momentum_factors(spark, dataset))
    assert (plan.count("- Sort "), plan.count("- Window ")) == (1, 2)


def test_date_filter_and_projection_are_pushed_down_to_scan(spark, dataset):
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        plan = get_physical_plan(regimes.market_index(spark, dataset))
    assert "GreaterThanOrEqual(date,2014-01-01)" in plan
    assert (
        "ReadSchema: struct<line_id:bigint,date:date,ticker:string,close:double>"
        in plan
    )
