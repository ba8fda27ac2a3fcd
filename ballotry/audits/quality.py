"""Data quality checks for stored and incoming voter records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    length,
    lit,
    struct,
    when,
)

from ballotry.functions.persons import is_of_voting_age
from ballotry.functions.times import age_in_years, leading_date
from ballotry.ingest.signups import (
    MESSAGE_METADATA_COLUMNS,
    flatten_persons,
    message_text,
)
from ballotry.schemas import ORIGIN_SCHEMA, TEXT, VOTER_SCHEMA, build_schema
from ballotry.session import create_local_df
from ballotry.storage.scratch import write_table


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match the declared schema."""


def quarantine_incomplete_voters(
    voters: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write voters without nulls to a new clean table, and the rest with ``null_columns`` to a new quarantine table.

    Returns the written row count and distinct id count for each combination of null columns.
    """
    actual = set(voters.dtypes)
    expected = {(field.name, field.dataType.simpleString()) for field in VOTER_SCHEMA}
    if actual != expected:
        missing = sorted(expected - actual)
        unexpected = sorted(actual - expected)
        raise SchemaMismatchError(
            f"voters lacks {missing} and has undeclared {unexpected}"
        )
    null_columns = concat_ws(
        ",", *[when(isnull(name), name) for name in VOTER_SCHEMA.names]
    )
    checked = voters.withColumn("null_columns", null_columns)
    is_complete = col("null_columns") == ""
    clean = write_table(voters.dropna(), clean_path)
    quarantined = write_table(checked.where(~is_complete), quarantine_path)
    return (
        quarantined.select("null_columns", "id")
        .union(clean.select(lit(""), "id"))
        .groupBy("null_columns")
        .agg(
            is_complete.alias("passed"),
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column as a string in one scan: null, empty and distinct counts, maximum length and mode."""
    string_df = df.select(*[col(name).cast("string") for name in df.columns])
    unpivoted = string_df.unpivot([], None, "column_name", "value")
    value, row_count = col("value"), col("rows")
    frequencies = unpivoted.groupBy("column_name", value).agg(count("*").alias("rows"))
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("rank"), value, row_count))
    )
    profiles = frequencies.groupBy("column_name").agg(
        F.sum(when(value.isNull(), row_count)).alias("null_rows"),
        F.sum(when(value == "", row_count)).alias("empty_rows"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        most_frequent["rows"].alias("top_rows"),
    )
    column_names_df = create_local_df(
        df.sparkSession,
        [{"column_name": name} for name in df.columns],
        build_schema(column_name=TEXT),
    )
    count_columns = ["null_rows", "empty_rows", "distinct_values", "top_rows"]
    return column_names_df.join(profiles, "column_name", "left").fillna(
        0, count_columns
    )


def find_age_mismatches(messages: DataFrame) -> DataFrame:
    """Return persons whose stated age differs from their age on the message date, with the effect on eligibility."""
    persons = flatten_persons(
        messages,
        message_text(),
        MESSAGE_METADATA_COLUMNS,
        ["id", "age", "date_of_birth"],
    )
    ages = (
        persons.where(col("age").isNotNull())
        .withColumns(
            {
                "born": leading_date(col("date_of_birth")),
                "today": col("msg_time").cast("date"),
            }
        )
        .select(
            *ORIGIN_SCHEMA.names,
            col("id").alias("voter_id"),
            col("age").alias("stated_age"),
            age_in_years(col("born"), col("today")).alias("computed_age"),
        )
    )
    stated_age = col("stated_age")
    computed_age = col("computed_age")
    finding = (
        when(computed_age.isNull(), "no_birth_date")
        .when(is_of_voting_age(stated_age) == is_of_voting_age(computed_age), "differs")
        .when(is_of_voting_age(stated_age), "wrongly_admitted")
        .otherwise("wrongly_refused")
    )
    return ages.where(~stated_age.eqNullSafe(computed_age)).withColumn(
        "finding", finding
    )
