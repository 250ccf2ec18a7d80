import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, size

from barwright.llm.minhash import MinHashConfig, estimated_similarity, sketch
from barwright.llm.near_dedup import find_near_duplicates
from tests.building import make_df, values
from tests.llm.corpus import (
    count_row_occurrences,
    make_edge_case_documents,
    make_documents_from_texts,
    words_of,
)


def brute_force_near_dedup(
    texts: list[str], config: MinHashConfig
) -> list[tuple[int, int]]:
    shingle_size = config.shingle_words
    shingle_sets = []
    for words in (words_of(text.encode().lower().decode()) for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= config.min_percent * len(a | b):
            to_merge = (components[i], components[j])
            components = [
                min(to_merge) if component in to_merge else component
                for component in components
            ]
    return [
        (len(shingles), component)
        for shingles, component in zip(shingle_sets, components)
    ]


def make_token_sequence(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_overlapping_corpus() -> list[str]:
    rng = random.Random(0)

    def make_edited_text(num_edits: int) -> str:
        words = make_token_sequence("crowd", 0, 120).split()
        for index in rng.sample(range(0, 120, 10), num_edits):
            words[index] = "changed"
        return " ".join(words)

    texts = [
        *(make_edited_text(rng.randrange(9)) for _ in range(90)),
        *(make_token_sequence("chain", 6 * step, 6 * step + 100) for step in range(12)),
        *(
            f"{make_token_sequence('form', 0, 80)} {make_token_sequence(f'own{n}_', 0, 5 + n % 20)}"
            for n in range(60)
        ),
        # Jaccard similarity of 17/20 shingles is exactly the 85% threshold; 16/19 is just below it.
        *(
            make_token_sequence("on", 0, 19),
            make_token_sequence("on", 0, 22),
            make_token_sequence("off", 0, 18),
            make_token_sequence("off", 0, 21),
        ),
        *(
            "Two words",
            "two\tWORDS\n",
            "two",
            "É x",
            "é x",
            "a a a",
            "a a a a a",
            "",
            " ",
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_shingles", [500_000, 2000])
def test_duplicate_groups_match_brute_force(spark, tile_shingles):
    texts = make_overlapping_corpus()
    config = MinHashConfig(3, 85)
    result_df = find_near_duplicates(
        make_documents_from_texts(spark, texts), config, tile_shingles
    )
    expected = brute_force_near_dedup(texts, config)
    assert values(result_df, "n_shingles", "component_id", by=["doc_id"]) == expected


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimates_correct_for_random_collisions(spark, bits):
    config = MinHashConfig(1, bits=bits)
    rows = [
        (
            make_token_sequence(f"t{n}_", 0, 90),
            make_token_sequence(f"t{n}_", shift, 90 + shift),
            (90 - shift) / (90 + shift),
        )
        for n in range(50)
        for shift in (0, 10, 30, 90)
    ]
    pairs_df = make_df(
        spark, "one string, other string, truth double", rows
    ).withColumns(
        {name: sketch(col(name), config)["signature"] for name in ("one", "other")}
    )
    estimate = estimated_similarity("one", "other", config)
    summary_rows = (
        pairs_df.groupBy("truth").agg(avg(estimate), F.max(size("one"))).collect()
    )
    true_similarities, mean_estimates, signature_sizes = zip(*summary_rows)
    np.testing.assert_allclose(mean_estimates, true_similarities, atol=0.025)
    assert set(signature_sizes) == {256 * bits // 64}


def test_bands_meet_miss_rate_at_threshold():
    assert MinHashConfig(3, 85).banding == (36, 7)
    assert MinHashConfig(5, 100).banding == (1, 256)
    assert 0.6 < MinHashConfig().min_estimate < MinHashConfig(3, 85).min_estimate < 0.75
    with pytest.raises(ValueError, match="miss rate"):
        MinHashConfig(min_percent=10, permutations=32)


def test_handles_edge_case_rows(spark):
    actual = count_row_occurrences(
        find_near_duplicates(make_edge_case_documents(spark)),
        "doc_id",
        "component_id",
        "kept",
    )
    retained = {(doc_id, doc_id, True): 1 for doc_id in range(1, 7)}
    assert actual == retained | {
        (None, None, True): 2,
        (6, 6, False): 2,
        (7, 7, True): 2,
    }
