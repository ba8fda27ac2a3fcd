"""Tests for reports and audits on small datasets that can be verified by hand."""

from ballotry.audits.comparison import diff_tables
from ballotry.audits.duplicates import tally_by_person
from ballotry.monitoring.consumer import compute_latency_per_hour
from ballotry.reports.estimates import estimate_registered_by_state
from ballotry.reports.publication import pool_city_results
from ballotry.reports.results import summarize_vote_switches
from ballotry.schemas import CONSUMER_OFFSET_SCHEMA, MESSAGE_SCHEMA
from ballotry.session import create_local_df
from tests.support import (
    START_TIME,
    at,
    make_candidates_df,
    make_message,
    collect_rows,
    make_vote,
    make_voter,
    make_voters_df,
    make_votes_df,
)


def pool_votes_by_location(spark, **choices_by_location):
    """Return pooled results for the given votes. Keys are ``state_city``; each character of a value is one voter's choice."""
    voters, votes = [], []
    for location, choices in choices_by_location.items():
        state, city = location.split("_")
        voters += [
            make_voter(f"{location}{n}", state=state, city=city)
            for n in range(len(choices))
        ]
        votes += [
            make_vote(f"{location}{n}", choice) for n, choice in enumerate(choices)
        ]
    input_dfs = (
        make_votes_df(spark, votes),
        make_voters_df(spark, voters),
        make_candidates_df(spark, "x", "y"),
    )
    return collect_rows(pool_city_results(*input_dfs, min_ballots=3).drop("area_pct"))


def test_pools_small_and_unanimous_cities_to_preserve_ballot_secrecy(spark):
    assert pool_votes_by_location(
        spark, A_mixed="xxy", A_unanimous="xxx", A_small="y", B_small="xy", C_small="y"
    ) == [
        ("city", "A", "mixed", "x", 2),
        ("city", "A", "mixed", "y", 1),
        ("rest_of_country", None, None, "x", 1),
        ("rest_of_country", None, None, "y", 2),
        ("rest_of_state", "A", None, "x", 3),
        ("rest_of_state", "A", None, "y", 1),
    ]


def test_withholds_candidate_when_pooling_cannot_anonymize_ballots(spark):
    assert pool_votes_by_location(spark, A_small="x", B_small="y") == [
        ("withheld", None, None, None, 2)
    ]


def test_pooling_prevents_disclosure_by_differencing_against_overall_result(spark):
    assert pool_votes_by_location(
        spark, A_large="xxxyyy", A_smaller="xxyy", B_lone="y"
    ) == [
        ("city", "A", "large", "x", 3),
        ("city", "A", "large", "y", 3),
        ("rest_of_country", None, None, "x", 2),
        ("rest_of_country", None, None, "y", 3),
    ]


def test_registration_estimate_returns_total_row_for_empty_input(spark):
    assert collect_rows(estimate_registered_by_state(make_voters_df(spark, []))) == [
        ("total", None, 0, 0)
    ]


def test_vote_switches_ignore_exact_duplicates(spark):
    votes = [
        make_vote("copied", "x"),
        make_vote("copied", "x"),
        make_vote("loyal", "x"),
        make_vote("loyal", "y", 1),
        make_vote("loyal", "x", 2),
    ]
    votes += [make_vote("torn", "y"), make_vote("torn", "x")]
    assert collect_rows(summarize_vote_switches(make_votes_df(spark, votes))) == [
        ("x", "x", 1, 50),
        ("x", "y", 1, 50),
    ]


def test_tally_keeps_earliest_ballot_for_person_with_multiple_ids(spark):
    linking_minor = make_voter(
        "link", age=17, email="a@mail.example", phone_number="(555) 1"
    )
    voters_df = make_voters_df(
        spark,
        [
            make_voter("a"),
            linking_minor,
            make_voter("b", phone_number="5551"),
            make_voter("other"),
        ],
    )
    votes_df = make_votes_df(
        spark,
        [
            make_vote("link", "x", 0),
            make_vote("b", "y", 1),
            make_vote("a", "x", 2),
            make_vote("other", "x", 3),
        ],
    )
    assert collect_rows(
        tally_by_person(votes_df, voters_df, make_candidates_df(spark, *"xyz"))
    ) == [
        ("x", 2, 1, 1, 50, 1),
        ("y", 1, 1, 0, 50, 1),
        ("z", 0, 0, 0, 0, 3),
    ]


def test_diff_tables_classifies_every_difference_type(spark):
    unchanged_rows = [make_voter("same", age=None)] * 2
    source_rows = [
        *unchanged_rows,
        make_voter("gone"),
        make_voter("fewer"),
        make_voter("fewer"),
        make_voter("more"),
        make_voter("moved", city=None),
    ]
    target_rows = [
        *unchanged_rows,
        make_voter("new"),
        make_voter("fewer"),
        make_voter("more"),
        make_voter("more"),
        make_voter("moved", city=""),
    ]
    assert collect_rows(
        diff_tables(
            make_voters_df(spark, source_rows),
            make_voters_df(spark, target_rows),
            ["id"],
        )
    ) == [
        ("fewer", 2, 1, 1, 0, "fewer_rows"),
        ("gone", 1, 0, 1, 0, "absent"),
        ("more", 1, 2, 0, 1, "more_rows"),
        ("moved", 1, 1, 1, 1, "altered"),
        ("new", 0, 1, 0, 1, "unexpected"),
    ]


def test_latency_is_measured_to_first_commit_past_message_offset(spark):
    offset_rows = [
        {
            "batch_id": n,
            "partition_id": 0,
            "next_offset": offset,
            "planned_at": START_TIME,
            "committed_at": committed_at,
        }
        for n, (offset, committed_at) in enumerate(
            [(1, at(10)), (1, at(20)), (2, at(31)), (3, None)]
        )
    ]
    messages_df = create_local_df(
        spark, [make_message(offset, "") for offset in range(4)], MESSAGE_SCHEMA
    )
    latency_df = compute_latency_per_hour(
        create_local_df(spark, offset_rows, CONSUMER_OFFSET_SCHEMA), messages_df
    )
    assert collect_rows(latency_df) == [(0, START_TIME, 4, 2, 20_000, 30_000)]
