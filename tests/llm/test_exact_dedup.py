import random
from collections import Counter, defaultdict
from hashlib import sha256

from barwright.llm import exact_dedup, queries
from barwright.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.building import override_skew_threshold, values
from tests.llm.corpus import (
    count_row_occurrences,
    make_edge_case_documents,
    make_documents_from_texts,
    words_of,
)


def test_keeps_longest_original_and_ignores_only_ascii_whitespace(spark):
    docs_df = make_documents_from_texts(
        spark, ["ab c", "a\tb\r\nc", "a b\v\fc", "abc", "Abc", "ab\u00a0c", "éé", "éé "]
    )
    actual = values(
        find_exact_duplicates(docs_df), "keep_id", "group_size", "kept", by=["doc_id"]
    )
    assert actual == [
        *[(1, 4, False), (1, 4, True), (1, 4, False), (1, 4, False)],
        *[(4, 1, True), (5, 1, True), (7, 2, False), (7, 2, True)],
    ]


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    hashed_dfs = []
    original_join = exact_dedup.join_few
    monkeypatch.setattr(
        exact_dedup,
        "join_few",
        lambda *args: hashed_dfs.append(args[1]) or original_join(*args),
    )
    docs_df = make_documents_from_texts(
        spark, ["alone", "abcdef", "xycdef", "abcdeX", "abc def"]
    )
    result_df = find_exact_duplicates(docs_df, prefix_bytes=2)
    assert values(hashed_dfs[0], "key.doc_id") == [1, 3, 4]
    assert values(result_df, "keep_id", by=["doc_id"]) == [0, 4, 2, 3, 4]


def test_handles_group_above_skew_threshold(spark):
    with override_skew_threshold(spark, 50):
        result_df = find_exact_duplicates(
            make_documents_from_texts(
                spark, ["same"] * 300 + [f"{n:04}" for n in range(300)]
            )
        )
        counts = count_row_occurrences(result_df, "group_size", "kept")
    assert counts == {(300, True): 1, (300, False): 299, (1, True): 300}


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    actual = count_row_occurrences(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    )
    blank_group = {
        (1, 3, 4, False): 1,
        (2, 3, 4, False): 1,
        (3, 3, 4, True): 1,
        (None, 3, 4, False): 1,
    }
    singletons = {
        (None, None, 1, True): 1,
        (4, 4, 1, True): 1,
        (5, 5, 1, True): 1,
        (7, 7, 1, True): 2,
    }
    assert actual == blank_group | singletons | {
        (6, 6, 3, True): 1,
        (6, 6, 3, False): 2,
    }
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id") == [None, 3, 4, 5, 6, 7, 7]


def test_query_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a", "é", " ", "\n", "\v", "\u00a0", "long" * 80]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(500)),
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(words_of(text))].append((-len(text or ""), doc_id))
    expected = Counter(
        (
            doc_id,
            min(rows)[1],
            len(rows),
            doc_id == min(rows)[1],
            sha256(text.encode()).hexdigest(),
        )
        for text, rows in groups.items()
        for _, doc_id in rows
    )
    make_documents_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        count_row_occurrences(queries.exact_duplicate_groups(spark, str(tmp_path)), "*")
        == expected
    )
