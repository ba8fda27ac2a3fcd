"""Build the capture index for a set of archives using an external merge sort.

Each task reads an archive and stores its captures as sorted runs of index lines: URL key, timestamp and a
JSON object, as in the CDXJ format. Sampled lines partition the key space into ranges of bounded size, every
run is split at the range boundaries, and one task merges each range's slices with a loser tree. The whole line
is the sort key, so even the history of a single hot URL is spread across as many ranges as needed.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    split,
    xxhash64,
)

from ballotry.llm.common.files import FileSet, repartition_by_file
from ballotry.llm.common.tasks import Batches, Columns, map_groups, map_partitions
from ballotry.llm.warc.archives import PAGE_ID, REFERS_TO_PAGE_ID
from ballotry.llm.warc.loser_tree import merge_runs
from ballotry.llm.warc.records import Record, read_records
from ballotry.llm.warc.urls import url_key
from ballotry.operators.ordered import ordered_groups, position, lag_value
from ballotry.session import get_shuffle_partitions
from ballotry.storage.scratch import materialize

_DETAILS_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
    "file string, offset long, length long"
)
_SAMPLES_PER_RANGE = 16
_SHA1 = re.compile(
    "sha-?1:(?:(?P<base32>[a-z2-7]{32})|(?P<hex>[0-9a-f]{40}))",
    re.ASCII | re.IGNORECASE,
)


def build_capture_index(
    spark: SparkSession, path: str, run_lines: int = 20_000, range_lines: int = 200_000
) -> DataFrame:
    """Scan the archives at ``path`` and return one row per response or revisit record.

    ``position`` is the 0-based row number in the global sort order: ``url_key``, then ``timestamp`` (14 digits),
    then the rest of the line. A page's history is therefore contiguous. The other columns are ``page_id``,
    ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (hex SHA-1; for a revisit, of the referenced
    payload), ``refers_to`` (the response's page id), and the record's ``file``, ``offset`` and ``length``.

    A task sorts at most ``run_lines`` lines at a time and merges a ``shard`` of about ``range_lines`` lines.
    Payload size or SHA-1 is null for a revisit that does not declare it. The result is empty if there are no archives.
    """
    files = FileSet.at(spark, path)
    archives_df = repartition_by_file(files.manifest(spark))
    sort_fn = partial(_build_sorted_runs, files=files, run_lines=run_lines)
    runs_df = materialize(
        map_partitions(archives_df, sort_fn, "lines array<string>"), "capture-runs"
    )
    num_captures = runs_df.agg(F.sum(F.size("lines"))).first()[0] or 0
    boundaries = spark.sparkContext.broadcast(
        _compute_range_boundaries(
            runs_df, min(range_lines, num_captures // get_shuffle_partitions(spark))
        )
    )
    slices_df = map_partitions(
        runs_df,
        lambda batches: _partition_runs(batches, boundaries.value),
        "shard int, lines array<string>",
    )
    shard_sizes = dict(
        sorted(slices_df.groupBy("shard").agg(F.sum(F.size("lines"))).collect())
    )
    merge_fn = partial(
        _merge_range,
        starts=dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))),
    )
    merged_df = map_groups(
        slices_df, ["shard"], merge_fn, "position long, shard int, line string"
    )
    fields = split("line", " ", 3)
    details = inline(array(from_json(fields[2], _DETAILS_SCHEMA)))
    return merged_df.select(
        "position",
        "shard",
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        details,
    )


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add a 1-based ``visit`` number per URL and a payload ``changed`` flag to a :func:`build_capture_index` result."""
    histories = ordered_groups(
        materialize(index, "captures"), ["url_key"], ["position"]
    )
    visits_df = histories.scan(
        visit=position(), before=lag_value(col("payload_digest"))
    ).rows()
    return visits_df.withColumn(
        "changed", ~col("payload_digest").eqNullSafe(col("before"))
    ).drop("before")


def _build_sorted_runs(
    batches: Batches, files: FileSet, run_lines: int
) -> Iterator[Columns]:
    for file_name in chain.from_iterable(
        batch["file"].to_pylist() for batch in batches
    ):
        with files.open(file_name) as stream:
            records = (
                record
                for record in read_records(stream)
                if record.headers["warc-type"] in ("response", "revisit")
            )
            lines = (_format_index_line(record, file_name) for record in records)
            while run := sorted(islice(lines, run_lines)):
                yield [[run]]


def _format_index_line(record: Record, file_name: str) -> str:
    headers = record.headers
    size, digest = _size_and_digest(record)
    page_id, refers_to = (
        headers.get(name.lower()) for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    details = {
        "page_id": page_id and int(page_id),
        # WARC 1.0 wrapped the target URI in angle brackets.
        "url": re.sub(r"^<(\w+://.*)>$", r"\1", headers["warc-target-uri"]),
        "record_type": headers["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "file": file_name,
        "offset": record.offset,
        "length": record.length,
    }
    timestamp = re.sub(r"\D", "", headers["warc-date"])[:14]
    return f"{url_key(details['url'])} {timestamp} {json.dumps(details)}"


def _size_and_digest(record: Record) -> tuple[int | None, str | None]:
    """Return the payload size and hex SHA-1, computed for a response or parsed from the headers for a revisit."""
    if record.headers["warc-type"] == "response":
        return len(record.payload), hashlib.sha1(record.payload).hexdigest()
    size = record.http_headers.get("content-length", "")
    sha1_match = _SHA1.fullmatch(record.headers.get("warc-payload-digest", ""))
    digest = (
        sha1_match
        and (
            sha1_match["hex"]
            or base64.b32decode(sha1_match["base32"], casefold=True).hex()
        ).lower()
    )
    return int(size) if size.isdecimal() else None, digest


def _compute_range_boundaries(runs_df: DataFrame, range_lines: int) -> list[str]:
    """Return the lower bound of every range but the first, using a fixed number of sampled lines per range."""
    stride = max(range_lines // _SAMPLES_PER_RANGE, 1)
    sample_df = runs_df.select(explode("lines").alias("line")).where(
        pmod(xxhash64("line"), lit(stride)) == 0
    )
    return sorted(sample_df.toArrow()[0].to_pylist())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _partition_runs(batches: Batches, boundaries: list[str]) -> Iterator[Columns]:
    for run in chain.from_iterable(batch["lines"] for batch in batches):
        lines_by_shard = {
            shard: list(lines)
            for shard, lines in groupby(run.as_py(), partial(bisect_right, boundaries))
        }
        yield list(lines_by_shard), list(lines_by_shard.values())


def _merge_range(pieces: pa.Table, starts: dict[int, int]) -> Columns:
    lines = list(
        merge_runs((line.as_py() for line in run.values) for run in pieces["lines"])
    )
    shard = pieces["shard"][0].as_py()
    return starts[shard] + np.arange(len(lines)), np.full(len(lines), shard), lines
