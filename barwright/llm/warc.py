"""Web archives (WARC 1.1): writing pages as records, and reading pages back from records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    length,
    lit,
    regexp_replace,
    sha1,
    when,
)

from barwright.llm.rows import join_few
from barwright.plans.joins import salted_join
from barwright.plans.scratch import materialize, scratch_scope

MIN_REVISIT_BYTES = 1000

# Standard WARC profile for a revisit record, which omits a payload stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per page to a new ``output_dir``, with one gzip stream per file.

    The payload is ``html`` in UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest ``page_id`` (nulls sort first) is the response, and
    the others are revisits that refer to it. All other pages are responses. Rows with the same id,
    URL and payload each produce an identical record. The header for a null id or URL is omitted,
    and control characters and spaces in a URL become ``%20``. Long pages are not truncated, other
    columns are ignored, and empty input gives archives with no records.
    """
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    captures = pages.select("page_id", col("url").cast("string"), payload).withColumn(
        "capture", expr("struct(page_id, xxhash64(url is null, url, payload) as hash)")
    )
    with scratch_scope():
        # Deduplicate payloads by SHA-256, because SHA-1 collisions can be crafted.
        content_hashes = materialize(
            _with_digest_and_record_id(
                captures.where(length("payload") >= min_revisit_bytes)
            ).selectExpr(
                "capture",
                "page_id",
                "record_id",
                "unhex(sha2(payload, 256)) as content",
            )
        )
        originals = materialize(
            content_hashes.groupBy("content")
            .agg(
                expr("max(struct(page_id, record_id)) as last"),
                count("*").alias("uses"),
            )
            .where("uses > 1")
            .selectExpr("content", "last.record_id as original")
        )
        revisits = salted_join(content_hashes, originals, "content", "inner").where(
            "record_id != original"
        )
        revisit_refs = materialize(revisits.select("capture", "original").distinct())
        records = _with_digest_and_record_id(
            join_few(captures, revisit_refs, "capture")
        )
        writer = records.select(_format_record(fetched_at)).write
        writer.text(output_dir, compression="gzip", lineSep="\r\n\r\n")


def describe_archived_pages(records: DataFrame) -> DataFrame:
    """Return metadata for each response and revisit in the output of ``read_records``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type``,
    ``refers_to`` and ``url``. Size and digest are computed from the payload as read. A revisit
    inherits them from its response; they and ``refers_to`` are null if that response is missing.
    """
    metadata = materialize(
        records.where("record_type in ('response', 'revisit')").selectExpr(
            "try_cast(headers['page-id'] as long) as page_id",
            "record_type",
            "url",
            "if(record_type = 'revisit', headers['warc-refers-to'], record_id) as holder",
            "bigint(length(payload)) as payload_bytes",
            "sha1(payload) as payload_digest",
        )
    )
    responses = metadata.where("record_type = 'response'")
    revisits = metadata.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    response_lookup = responses.dropDuplicates(["holder"]).selectExpr(
        "holder", "page_id as refers_to", "payload_bytes", "payload_digest"
    )
    resolved_revisits = salted_join(revisits, response_lookup, "holder")
    combined = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return combined.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _with_digest_and_record_id(captures: DataFrame) -> DataFrame:
    """Add the payload's ``digest`` and a deterministic ``record_id``."""
    hash_expr = "md5(to_json(struct(page_id, url, digest)))"
    uuid_regex_args = (
        r"'(.{8})(.{4}).(.{3}).(.{3})(.{12})', '<urn:uuid:$1-$2-3$3-8$4-$5>'"
    )
    with_digest = captures.withColumn("digest", sha1("payload"))
    return with_digest.withColumn(
        "record_id", expr(f"regexp_replace({hash_expr}, {uuid_regex_args})")
    )


def _format_record(fetched_at: datetime) -> Column:
    """Format a complete WARC record, excluding the two trailing CRLFs."""
    is_revisit = col("original").isNotNull()
    http_headers = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        length("payload"),
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original"),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_headers) + length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    return concat(
        concat_ws("\r\n", lit("WARC/1.1"), *lines),
        lit("\r\n\r\n"),
        http_headers,
        body.cast("string"),
    )
