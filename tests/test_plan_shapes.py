"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from ballotry.ingest.archive import flat_archive
from ballotry.ingest.candidates import screen_replies
from ballotry.ingest.signups import (
    filter_accepted,
    eligible_voters,
    filter_rejected,
    triage,
)
from ballotry.monitoring.topic import summarize_batch_progress
from ballotry.plans import audits, ingest, monitoring, reports
from ballotry.reports.electorate import get_first_ballots, get_voter_profiles
from ballotry.sources.tables import read_table
from tests.support import explain_plan


def count_json_parses(df):
    return explain_plan(df).count('{"wrapped_')


def get_scanned_columns(df):
    return {
        name
        for read_schema in re.findall(r"ReadSchema: (.*)", explain_plan(df))
        for name in re.findall(r"(\w+):", read_schema)
    }


@pytest.mark.parametrize(
    "decode",
    [
        eligible_voters,
        flat_archive,
        lambda df: filter_accepted(triage(df)),
        lambda df: filter_rejected(triage(df)),
    ],
    ids=["eligible", "archive", "accepted", "rejected"],
)
def test_decoding_parses_json_once_without_shuffle_or_python_udf(
    spark, sample_dir, decode
):
    decoded_df = decode(read_table(spark, sample_dir, "voter_messages"))
    assert count_json_parses(decoded_df) == 1
    assert "Exchange" not in explain_plan(decoded_df) and "Python" not in explain_plan(
        decoded_df
    )


@pytest.mark.parametrize(
    "plan",
    [
        ingest.screen_candidate_pool,
        ingest.assign_votes_per_batch,
        ingest.assign_votes_per_voter,
        audits.age_consistency_audit,
    ],
)
def test_row_level_plans_have_no_shuffle_or_join(spark, sample_dir, plan):
    result_df = plan(spark, sample_dir)
    assert count_json_parses(result_df) == 1
    assert "Exchange" not in explain_plan(result_df)


@pytest.mark.parametrize(
    ("decode", "table"),
    [
        (triage, "voter_messages"),
        (flat_archive, "voter_messages"),
        (screen_replies, "api_replies"),
    ],
)
def test_decoding_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, decode, table
):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explain_plan(decode(read_table(spark, sample_dir, table)), "codegen"),
    )
    assert 0 < max(map(int, method_sizes)) <= 8000


def test_only_required_person_fields_are_decoded(spark, sample_dir):
    report_df = summarize_batch_progress(
        read_table(spark, sample_dir, "voter_messages")
    )
    assert count_json_parses(report_df) == 1
    assert "uuid" in explain_plan(report_df) and not re.search(
        "password|postcode|city", explain_plan(report_df)
    )


def test_deduplication_applies_partial_window_group_limit_before_shuffle(
    spark, sample_dir
):
    for deduplicated_df in (
        get_voter_profiles(read_table(spark, sample_dir, "voters"), "state"),
        get_first_ballots(read_table(spark, sample_dir, "votes")),
    ):
        assert "row_number(), 1, Partial" in explain_plan(deduplicated_df)


@pytest.mark.parametrize(
    ("plan", "columns"),
    [
        (reports.candidate_tally, {"id", "full_name", "candidate_id"}),
        (
            reports.vote_share_by_state,
            {"id", "age", "state", "voter_id", "candidate_id"},
        ),
        (monitoring.offset_gaps, {"partition_id", "msg_offset", "msg_time"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, plan, columns):
    assert get_scanned_columns(plan(spark, sample_dir)) == columns


def test_age_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "GreaterThanOrEqual(age,19)" in explain_plan(
        reports.certified_tally(spark, sample_dir)
    )
