"""Removal of repeated runs of lines, found by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    split,
    struct,
    transform,
    xxhash64,
)

from barwright.llm.rows import filter_duplicate_keys, join_few
from barwright.llm.text import WHITESPACE
from barwright.plans.joins import salted_join
from barwright.plans.rows import with_columns_evaluated_once
from barwright.plans.scratch import materialize


@dataclass(frozen=True)
class RunThreshold:
    """A long run has at least ``lines`` lines or ``chars`` characters, excluding blank lines."""

    lines: int = 3
    # A short sentence is enough, so that one-line headers and footers are also removed.
    chars: int = 30

    def __post_init__(self) -> None:
        if self.lines < 1 or self.chars < 1:
            raise ValueError("a long run has at least one line and one character")

    @property
    def window(self) -> int:
        """Window size in lines. Overlapping long runs of up to this size cover every longer run."""
        return max(self.lines, 2)


def drop_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove every line in a long run of lines that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id (nulls last), or higher up in the same document.
    Lines are split on line feeds, trimmed, and compared by a 64-bit hash and their length. Blank
    lines neither break a run nor count towards it; those inside a removed run are removed with it.
    The first occurrence of any line is always kept.

    Returns all rows and columns of ``docs`` with ``text`` deduplicated, and the zero-based numbers
    of the removed lines in ``removed_lines``, which replaces any column of that name. Null and
    empty texts are unchanged. Rows with the same id and text count as one document and get the same
    result. Very long texts are searched in full, and empty input gives an empty result.

    The smallest line hash of each window is a fingerprint, so any two copies of a long run share
    one. Positions are joined on their fingerprint, and only matches are extended in both
    directions. Equal extensions are grouped rather than compared pairwise, so boilerplate costs one
    row per occurrence.
    """
    text = col("text").cast("string")
    doc_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64(text).alias("hash")
    )
    texts = docs.select(
        doc_key.alias("doc"), text.alias("text"), struct("*").alias("record")
    )

    matches = filter_duplicate_keys(
        materialize(_compute_fingerprints(texts, threshold)), "fingerprint"
    )
    runs = materialize(_extend_matches(matches, threshold))
    first_occurrences = runs.groupBy("run").agg(
        F.min("place").alias("first"), count("*").alias("uses")
    )
    removed_lines = (
        salted_join(
            runs, materialize(first_occurrences.where("uses > 1")), "run", "inner"
        )
        .where("place > first")
        .groupBy("place.doc")
        .agg(
            expr("sort_array(array_distinct(flatten(collect_set(numbers)))) as removed")
        )
    )

    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    # The outer lambda only binds the split lines, so that the text is not split again for each line.
    deduped_text_sql = rf"transform(array(split(text, '\n')), lines -> array_join({kept_lines_sql}, '\n'))[0]"
    record = (
        col("record")
        .withField("text", expr(f"if(removed is null, text, {deduped_text_sql})"))
        .withField("removed_lines", expr("coalesce(removed, array())"))
    )
    joined = join_few(texts.drop("text"), materialize(removed_lines), "doc")
    joined = joined.withColumn("text", col("record.text").cast("string"))
    return joined.select(record.alias("record")).select("record.*")


def _build_windows_sql(lines_col: str, threshold: RunThreshold) -> str:
    """Build a SQL expression for the long runs in ``lines_col`` that fit in a window."""
    return f"""flatten(transform({lines_col}, (line, start) -> filter(
        transform(
            sequence(1, least({threshold.window}, size({lines_col}) - start)),
            count -> slice({lines_col}, start + 1, count)),
        run -> size(run) >= {threshold.lines}
            or aggregate(run.chars, 0L, (sum, chars) -> sum + chars) >= {threshold.chars})))"""


def _compute_fingerprints(texts: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return each line with a window's minimum hash, plus the context its windows can span."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE)))
    line_structs = transform(
        trimmed,
        lambda line, number: struct(
            xxhash64(line).alias("hash"),
            number.alias("number"),
            length(line).alias("chars"),
        ),
    )
    lines = transform(
        F.filter(line_structs, lambda line: line["chars"] > 0),
        lambda line, position: line.withField("position", position),
    )
    radius = threshold.window - 1
    minima_sql = f"array_distinct(transform({_build_windows_sql('lines', threshold)}, w -> array_min(w).position))"
    return with_columns_evaluated_once(texts, {"lines": lines}).selectExpr(
        "doc",
        f"""inline(transform({minima_sql}, position -> named_struct(
            'fingerprint', lines[position].hash,
            'position', position,
            'around', slice(
                lines, greatest(position - {radius}, 0) + 1, least(position, {radius}) + 1 + {radius}
            ))))""",
    )


def _extend_matches(matches: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Extend each match in both directions to all windows in which it is the minimum."""
    windows_sql = f"filter({_build_windows_sql('around', threshold)}, w -> array_min(w).position = position)"
    return matches.selectExpr(
        "doc", "fingerprint", f"explode({windows_sql}) as lines"
    ).selectExpr(
        "struct(fingerprint, xxhash64(lines.hash, lines.chars) as extension) as run",
        "struct(doc, lines[0].number as start) as place",
        "sequence(lines[0].number, element_at(lines, -1).number) as numbers",
    )
