import random

import pytest

from barwright.llm.line_dedup import RunThreshold, drop_repeated_runs
from barwright.llm.text import WHITESPACE
from tests.building import override_skew_threshold, values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_row_occurrences,
    documents,
    make_edge_case_documents,
    make_documents_from_texts,
)


def brute_force_line_dedup(texts: list[str], threshold: RunThreshold) -> list[str]:
    seen_runs, results = set(), []
    for lines in (text.split("\n") for text in texts):
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.strip(WHITESPACE)
        ]
        removed_indices = set()
        for start in range(len(nonblank_indices)):
            for end in range(start, len(nonblank_indices)):
                run = tuple(
                    lines[index].strip(WHITESPACE)
                    for index in nonblank_indices[start : end + 1]
                )
                meets_threshold = (
                    len(run) >= threshold.lines or sum(map(len, run)) >= threshold.chars
                )
                if meets_threshold and run in seen_runs:
                    removed_indices.update(
                        range(nonblank_indices[start], nonblank_indices[end] + 1)
                    )
                seen_runs.add(run)
        results.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed_indices)
        )
    return results


def test_removes_repeated_long_runs_and_keeps_short_runs(spark):
    long_line = "p" * 200
    docs_df = make_documents_from_texts(
        spark,
        [
            f"a\nb\nc\nd\n{long_line}",
            "x\n b\r\n\nc\nd\n\ny",
            "a\nb\nz",
            f"q\n{long_line}",
        ],
    )
    assert values(
        drop_repeated_runs(docs_df), "text", "removed_lines", by=["doc_id"]
    ) == [
        (f"a\nb\nc\nd\n{long_line}", []),
        ("x\n\ny", [1, 2, 3, 4]),
        ("a\nb\nz", []),
        ("q", [1]),
    ]


def test_keeps_only_first_occurrence_of_single_sentence_footer(spark):
    footer = "Subscribe to our weekly letter."
    docs_df = make_documents_from_texts(
        spark, [f"story {number}\n{footer}" for number in range(3)]
    )
    actual = values(drop_repeated_runs(docs_df), "text", by=["doc_id"])
    assert actual == [f"story 0\n{footer}", "story 1", "story 2"]


@pytest.mark.parametrize(
    ("long_run", "max_rows"),
    [(RunThreshold(), 10**6), (RunThreshold(5, 14), 40), (RunThreshold(1, 99), 10**6)],
)
def test_winnowing_finds_all_repeated_runs(spark, long_run, max_rows):
    rng, lines = random.Random(0), ["a", "b", " b", "cc", "", "d" * 11, "é" * 6]
    lines += ["f" * 29, "g" * 30]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(60)]
    texts.append("\n".join(["same"] * 40))
    with override_skew_threshold(spark, max_rows):
        actual = values(
            drop_repeated_runs(make_documents_from_texts(spark, texts), long_run),
            "text",
            by=["doc_id"],
        )
    assert actual == brute_force_line_dedup(texts, long_run) != texts


def test_null_doc_id_is_ordered_last(spark):
    result_df = drop_repeated_runs(
        documents(spark, [(None, "a\nb\nc"), (9, "a\nb\nc")])
    )
    assert values(result_df, "doc_id", "text") == [(None, ""), (9, "a\nb\nc")]


def test_edge_case_rows_pass_through_unchanged(spark):
    docs_df = make_edge_case_documents(spark)
    result_df = drop_repeated_runs(docs_df)
    assert result_df.dtypes == [*docs_df.dtypes, ("removed_lines", "array<int>")]
    assert count_row_occurrences(result_df, "doc_id", "text") == count_row_occurrences(
        documents(spark, EDGE_CASE_DOCUMENTS), "doc_id", "text"
    )
