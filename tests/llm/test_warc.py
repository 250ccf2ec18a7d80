"""Test WARC reading and writing. All pages and archives, including corrupt ones, are synthetic."""

import gzip
import hashlib
import json
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from barwright.llm.warc import describe_archived_pages, write_archives
from barwright.llm.warc_members import normalise_archives, read_index, read_records
from tests.building import make_df, timestamp_at_hour, override_skew_threshold, values
from tests.llm.corpus import (
    PAGES_SCHEMA,
    count_row_occurrences,
    with_conflicting_columns,
)


def record(record_id: int, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
    )
    header += f"Note: a\r\n b\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_normalise_writes_each_record_as_indexed_gzip_member(spark, tmp_path):
    blocks = [
        b"",
        record(9, b"inner"),
        random.Random(0).randbytes(5 * 2**20),
        b"\r\n\r\n",
        b"last",
    ]
    records = [record(record_id, block) for record_id, block in enumerate(blocks)]
    warc_bytes = b"".join(records)
    source = tmp_path / "in put"
    target = tmp_path / "out put"
    (source / "more").mkdir(parents=True)
    (source / "a b.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (source / "more/a b.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:])
    )
    (source / "empty.warc.gz").write_bytes(gzip.compress(b""))

    assert normalise_archives(spark, str(source), str(target)) == 10
    assert len(list(target.iterdir())) == 6
    for archive in target.glob("a b-*.warc.gz"):
        data, index_lines = (
            archive.read_bytes(),
            archive.with_suffix(".gz.idx").read_text().splitlines(),
        )
        members = [
            data[entry["offset"] :][: entry["length"]]
            for entry in map(json.loads, index_lines)
        ]
        assert (
            list(map(gzip.decompress, members)) == records and b"".join(members) == data
        )

    filtered_index_df = read_index(spark, str(target)).where(
        "record_id in ('<urn:x:1>', '<urn:x:4>')"
    )
    result_df = read_records(filtered_index_df).selectExpr(
        "payload", "headers['note'] as note"
    )
    assert (
        values(result_df, "payload", "note")
        == [(blocks[1], "a b")] * 2 + [(b"last", "a b")] * 2
    )
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(source), str(target))


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(record(0, b"whole") + record(1, b"cut short")[:-9]),
        gzip.compress(record(0, b"whole"))[:-5],
        gzip.compress(b"no archive"),
    ],
    ids=["record", "stream", "other"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="bad.warc.gz is broken"):
        normalise_archives(spark, str(tmp_path / "bad.warc.gz"), str(tmp_path / "out"))
    assert not list((tmp_path / "out").iterdir())


@pytest.mark.parametrize("max_rows", [10**6, 20])
def test_pages_round_trip_with_revisits_referencing_max_page_id(
    spark, tmp_path, max_rows
):
    duplicate_html = "é" * 500
    small_html = "x" * 999
    large_html = "\r\n\r\nWARC/1.1\x00\U0001f600" * 100_000
    rows = [
        (n, f"http://a.test/{n}", duplicate_html) for n in (None, *range(60), 59, 3)
    ]
    rows += [
        (70, None, small_html),
        (71, "", small_html),
        (72, "a\r\nWARC-Type: x", None),
        (73, "é", ""),
    ]
    rows += [(74, "http://a.test/", large_html), (None, None, None)]
    streams_dir = str(tmp_path / "streams")
    seekable_dir = str(tmp_path / "seekable")
    with override_skew_threshold(spark, max_rows):
        write_archives(
            with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)),
            streams_dir,
            timestamp_at_hour(0),
        )
        normalise_archives(spark, streams_dir, seekable_dir)
        result_df = describe_archived_pages(
            read_records(read_index(spark, seekable_dir))
        ).drop("url")

    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 59)
            if html == duplicate_html and page_id != 59
            else ("response", None)
        )
        expected[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        ] += 1
    assert count_row_occurrences(result_df, *result_df.columns) == expected
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("seekable/*.gz")
    )
    assert warc_bytes.count(duplicate_html.encode()) == 2
