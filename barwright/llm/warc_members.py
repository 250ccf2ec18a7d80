"""Make gzipped web archives seekable, with one gzip member per record and an offset index.

A single-stream gzip file is not splittable, so one task must read it sequentially. Once it is
normalised, records support random access and any number of tasks can read the file in parallel.
Tasks open the files through PyArrow, so they must be on storage shared by all executors.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    left,
    length,
    lit,
    md5,
    regexp_extract,
    zeroifnull,
)

from barwright.sources.storage import Location

INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "offset long, length long, position long, record_id string, record_type string, url string"

# Approximate number of uncompressed archive bytes that a task reads per batch.
SPAN_BYTES = 4 * 2**20

_CHUNK_BYTES = 2**20
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> int:
    """Rewrite each ``*.gz`` archive under ``source`` into the new directory ``target``.

    Each file is decompressed in one streaming pass, and each record is written unchanged as its own
    gzip member. A sidecar ``.idx`` file holds one JSON line per record, with the member's
    ``offset``, ``length`` and uncompressed ``position``. Returns the number of records.

    Memory use is independent of file and record size. Input may already have multiple members with
    arbitrary boundaries. A file with no records gives an empty archive, and a truncated or invalid
    file fails the job. Files are renamed to their final paths only when complete, and task retries
    write identical bytes.
    """
    target_dir = Location(spark, target)
    target_dir.make_folder()
    files = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    stem = regexp_extract("_metadata.file_path", r"([^/]*?)(\.warc|\.txt)?\.gz$", 1)
    # Append a path hash, because files in different directories may share a name.
    name = format_string("%s-%s.warc.gz", stem, left(md5("path"), lit(8)))
    jobs = files.select(
        "_metadata.file_path", concat(lit(target_dir.uri), name).alias("target")
    )

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                _rewrite_archive(job["file_path"], job["target"], level)
                for job in batch.to_pylist()
            ]
            yield pa.record_batch({"records": pa.array(counts, pa.int64())})

    return (
        jobs.mapInArrow(rewrite_partition, "records long")
        .agg(zeroifnull(F.sum("records")))
        .first()[0]
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes of normalised archives, adding each entry's ``archive`` path."""
    reader = spark.read.options(mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}")
    entries = reader.json(archive_dir, INDEX_SCHEMA)
    path = col("_metadata.file_path")
    return entries.select(
        left(path, length(path) - len(INDEX_SUFFIX)).alias("archive"), "*"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read only the records listed in ``index``, seeking to each by its offset.

    Returns ``record_id``, ``record_type``, ``url``, ``headers`` keyed by lowercase name, and
    ``payload``: the raw body for an HTTP message, otherwise the record's entire content block.
    """
    passthrough_columns = ["record_id", "record_type", "url"]

    def read_span(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("offset")
        fs, path = _resolve_filesystem(entries["archive"][0].as_py())
        with fs.open_input_file(path) as archive:
            byte_ranges = zip(
                entries["length"].to_pylist(), entries["offset"].to_pylist()
            )
            headers, payloads = zip(
                *(
                    _parse_member(archive.read_at(*byte_range))
                    for byte_range in byte_ranges
                )
            )
        return (
            entries.select(passthrough_columns)
            .append_column(
                "headers", pa.array(headers, pa.map_(pa.string(), pa.string()))
            )
            .append_column("payload", pa.array(payloads, pa.binary()))
        )

    # Index rows are small but expensive to process, so Spark must not coalesce their partitions.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = index.withColumn("span", expr(f"position div {SPAN_BYTES}"))
    schema = ", ".join(f"{name} string" for name in passthrough_columns)
    return (
        spans.repartition(num_partitions, "archive", "span")
        .groupBy("archive", "span")
        .applyInArrow(
            read_span, f"{schema}, headers map<string, string>, payload binary"
        )
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


@contextmanager
def _open_atomic_writer(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to ``uri`` on success."""
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def _rewrite_archive(source: str, target: str, level: int) -> int:
    fs, path = _resolve_filesystem(source)
    record_count = position = 0
    with (
        fs.open_input_stream(path, compression=None) as compressed,
        io.BufferedReader(gzip.open(compressed), _CHUNK_BYTES) as stream,
        _open_atomic_writer(target + INDEX_SUFFIX) as index,
        _open_atomic_writer(target) as archive,
    ):
        try:
            while header_block := _read_header_block(stream):
                headers, offset = _parse_headers(header_block), archive.tell()
                remaining = size = int(headers["content-length"])
                compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
                archive.write(compressor.compress(header_block))
                while remaining > 0 and (
                    chunk := stream.read(min(remaining, _CHUNK_BYTES))
                ):
                    archive.write(compressor.compress(chunk))
                    remaining -= len(chunk)
                if remaining or stream.read(4) != b"\r\n\r\n":
                    raise ValueError("a record does not end where its length says")
                archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
                entry = {
                    "offset": offset,
                    "length": archive.tell() - offset,
                    "position": position,
                    "record_id": headers.get("warc-record-id"),
                    "record_type": headers.get("warc-type"),
                    "url": headers.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                record_count, position = (
                    record_count + 1,
                    position + len(header_block) + size + 4,
                )
        except (ValueError, KeyError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(
                f"{source} is broken after {record_count} records: {error!r}"
            ) from error
    return record_count


def _read_header_block(stream: BinaryIO) -> bytes:
    """Read a record's headers, including the closing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        continue
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not begin with its version")
    header_block = bytearray(line)
    while header_block and line != b"\r\n":
        header_block += (line := stream.readline())
        if not line:
            raise ValueError("the headers of a record do not end")
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _parse_member(member: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, rest = zlib.decompress(member, _GZIP_WINDOW).partition(b"\r\n\r\n")
    headers = _parse_headers(header_block)
    block = rest[: int(headers["content-length"])]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(b"\r\n\r\n")[2] if is_http else block
