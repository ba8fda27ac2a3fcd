"""Response health metrics and schema drift detection for the person service."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    lit,
    map_from_arrays,
    schema_of_variant,
    try_element_at,
    try_variant_get,
    when,
)

from ballotry.functions.json_text import json_type, parse_structure
from ballotry.functions.shares import percent_of_total
from ballotry.ingest.signups import message_text
from ballotry.schemas import INT, PERSON_SCHEMA, TEXT, walk_schema
from ballotry.session import session_options
from ballotry.storage.scratch import materialize

_LEVELS_PER_PLAN = 6


def summarize_reply_health(replies: DataFrame) -> DataFrame:
    """Return reply counts, empty body counts and exact response time percentiles per run date and status.

    Percentiles are computed from a histogram with one row per distinct millisecond value.
    """
    group_keys = ["run_date", "status"]
    elapsed = col("elapsed_ms")
    histogram = replies.groupBy(*group_keys, elapsed).agg(
        count("*").alias("replies"),
        count(elapsed).alias("timed"),
        count_if(coalesce("body", lit("")) == "").alias("empty_bodies"),
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("timed").over(group_window.orderBy(elapsed)),
            "in_all": F.sum("timed").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("in_all") * percent, elapsed))

    status_stats = cumulative.groupBy(*group_keys).agg(
        F.sum("replies").alias("replies"),
        F.sum("empty_bodies").alias("empty_bodies"),
        percentile(50).alias("median_ms"),
        percentile(95).alias("p95_ms"),
        F.max(elapsed).alias("max_ms"),
    )
    run_pct = percent_of_total("replies", "run_date").alias("run_pct")
    return status_stats.select(
        *group_keys, "replies", run_pct, "empty_bodies", "median_ms", "p95_ms", "max_ms"
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Classify each field path and JSON type seen in person records as ``ok``, ``mistyped`` or ``undeclared``."""
    objects = _deduplicate_by_json_shape(messages).withColumn(
        "field_path", lit(None).cast("string")
    )
    levels = []
    while not levels or not objects.isEmpty():
        levels.append(_explode_json_fields(objects))
        objects = levels[-1].where(col("json_type") == "object")
        if len(levels) % _LEVELS_PER_PLAN == 0:
            # Truncate the lineage to keep query plans small for deeply nested documents.
            objects = materialize(objects, "objects")
    fields = reduce(DataFrame.union, levels)
    observed_fields = fields.groupBy("field_path", "json_type").agg(
        F.sum("persons").alias("persons"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    types = {
        path: {TEXT: "string", INT: "integer"}.get(dtype, "object")
        for path, dtype in walk_schema(PERSON_SCHEMA)
    }
    declared_type = try_element_at(
        map_from_arrays(lit(list(types)), lit(list(types.values()))), "field_path"
    )
    status = when(declared_type.isNull(), "undeclared").when(
        col("json_type").isin(declared_type, "null"), "ok"
    )
    return observed_fields.withColumn("verdict", status.otherwise("mistyped"))


def _deduplicate_by_json_shape(messages: DataFrame) -> DataFrame:
    """Keep one person record per inferred schema. There are few distinct schemas, so few records need flattening."""
    with session_options(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        results = try_variant_get(
            parse_structure(message_text()), "$.results", "array<variant>"
        )
        persons = messages.select("msg_time", explode(results).alias("value"))
        shapes = persons.groupBy(schema_of_variant("value").alias("shape")).agg(
            first("value").alias("value"),
            count("*").alias("persons"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        return materialize(shapes.drop("shape"), "shapes")


def _explode_json_fields(objects: DataFrame) -> DataFrame:
    metrics = ["persons", "first_seen", "last_seen"]
    fields = objects.select(
        "field_path",
        *metrics,
        explode(try_variant_get("value", "$", "map<string,variant>")),
    )
    path = concat_ws(".", "field_path", "key").alias("field_path")
    return fields.select(
        path, json_type(col("value")).alias("json_type"), "value", *metrics
    )
