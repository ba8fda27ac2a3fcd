"""Write WARC file sets with large payloads deduplicated, register existing crawler output, and fetch payloads."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

import ballotry
from ballotry.llm.common.files import FileSet
from ballotry.llm.common.tasks import Batches, Columns, map_partitions, slice_batches
from ballotry.llm.warc.records import encode_record, read_records
from ballotry.llm.warc.urls import encode_target_uri
from ballotry.operators.lookup import skew_aware_join, dimension_join
from ballotry.storage.scratch import materialize

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# WARC extension fields for the page id and, on a revisit, the id of the original page.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    level: int = 4,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a
    response, and the others as revisits of it. ``captured_at`` is a UTC timestamp. Grouping uses only digests,
    not the payloads themselves. Returns the manifest: ``file``, ``n_records`` and ``n_bytes``.

    Null html becomes an empty payload, a null URL ``about:blank`` and a missing timestamp ``UNKNOWN_DATE``. Null
    ids sort first. Exact duplicate rows each get a record of the same type. Empty input produces no files.
    """
    files = FileSet.create(pages.sparkSession, path)
    timestamp = lit(None).cast("timestamp_ntz") if captured_at is None else captured_at
    date = concat(
        translate(substring(timestamp.cast("string"), 1, 19), " ", "T"), lit("Z")
    )
    date = coalesce(date, lit(UNKNOWN_DATE))
    page = struct(col("page_id").cast("long").alias("id"), date.alias("date"), "url")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    # Records identify payloads by SHA-1, but deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    dedup_key = when(length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    keyed_df = pages.select(
        page.alias("page"), payload.alias("payload"), dedup_key.alias("identity")
    )
    groups_df = keyed_df.groupBy("identity").agg(
        F.max("page").alias("original"), count("identity").alias("copies")
    )
    duplicates_df = materialize(
        groups_df.where("copies > 1").drop("copies"), "repeated-payloads"
    )
    records_df = dimension_join(keyed_df, duplicates_df, ["identity"]).select(
        "page", "original", "payload"
    )
    write_fn = partial(
        _write_partition, files=files, file_bytes=file_bytes, level=level
    )
    return files.commit(
        map_partitions(
            records_df, write_fn, "file string, n_records long, n_bytes long"
        )
    )


def register_archives(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Register the ``*.warc.gz`` files found recursively under ``source`` as a file set in the new directory ``path``.

    The files are not moved or copied. Each record must be a separate gzip member, as in standard crawler output.
    Returns the manifest: ``file`` and ``n_bytes``.
    """
    archives_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
        .load(source)
    )
    return FileSet.create(spark, path).commit(
        archives_df.select("path", "length").toDF("file", "n_bytes")
    )


def with_payloads(captures: DataFrame, index: DataFrame, path: str) -> DataFrame:
    """Add the full ``payload`` to ``captures``, a subset of the ``index`` of the archives at ``path``.

    A revisit gets the payload of its response, or null if that response is not in the index. Each payload is
    read once, regardless of how many captures share it.
    """
    content_key = struct(
        "payload_digest", coalesce("refers_to", "page_id").alias("page_id")
    ).alias("_content")
    requested_df = materialize(captures.select("*", content_key), "wanted-captures")
    grouped_responses = index.where(col("record_type") == "response").groupBy(
        content_key
    )
    locations_df = grouped_responses.agg(
        F.min(struct("file", "offset")).alias("place")
    ).select("_content", "place.*")
    locations_df = materialize(
        locations_df.join(requested_df.select("_content").distinct(), "_content"),
        "places",
    )
    payloads_df = (
        fetch_payloads(locations_df, path)
        .join(locations_df, ["file", "offset"])
        .select("_content", "payload")
    )
    return skew_aware_join(
        requested_df.drop("payload"), payloads_df, ["_content"]
    ).drop("_content")


def fetch_payloads(captures: DataFrame, path: str) -> DataFrame:
    """Return ``file``, ``offset`` and ``payload`` for the given index rows. Revisits have an empty payload."""
    locations_df = (
        captures.select("file", "offset")
        .repartition("file")
        .sortWithinPartitions("file", "offset")
    )
    fetch_fn = partial(_fetch_partition, files=FileSet.at(captures.sparkSession, path))
    return map_partitions(
        locations_df, fetch_fn, "file string, offset long, payload binary"
    )


def _write_partition(
    batches: Batches, files: FileSet, file_bytes: int, level: int
) -> Iterator[Columns]:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    for file_index, first_row in enumerate(rows):
        file_name, stream = files.new_file(file_index, ".warc.gz")
        with stream:
            num_records, num_bytes = 0, stream.write(
                _encode_warcinfo(file_name, first_row["page"]["date"], level)
            )
            for row in chain([first_row], rows):
                num_records += 1
                num_bytes += stream.write(_encode_capture(**row, level=level))
                if num_bytes >= file_bytes:
                    break
        yield [file_name], [num_records], [num_bytes]


def _encode_warcinfo(file_name: str, date: str, level: int) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        headers, f"software: ballotry/{ballotry.__version__}\r\n".encode(), level
    )


def _encode_capture(
    page: dict, original: dict | None, payload: bytes, level: int
) -> bytes:
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        PAGE_ID: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % len(payload)
    if original in (None, page):
        return encode_record(headers, http_head + payload, level)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
        REFERS_TO_PAGE_ID: original["id"],
    }
    return encode_record(headers, http_head, level)


def _record_id(page: dict, digest: str) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a record written by another task."""
    content = f"{page['id']} {page['date']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, content).urn}>"


def _fetch_partition(batches: Batches, files: FileSet) -> Iterator[Columns]:
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, file_locations in groupby(
        locations, lambda location: location["file"]
    ):
        with files.open(file_name) as stream:
            for location in file_locations:
                stream.seek(location["offset"])
                yield [file_name], [location["offset"]], [
                    next(read_records(stream)).payload
                ]
