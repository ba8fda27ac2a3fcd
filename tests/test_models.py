"""Model tests using holdout data, reference implementations and synthetic cases."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from ballotry.models.choice import Accuracy, evaluate_holdout_accuracy, predict_choices
from ballotry.models.confidence import bootstrap_share_intervals
from ballotry.models.projection import project_weighted_result
from ballotry.models.segments import cluster_cities
from ballotry.models.suspicion import compute_anomaly_scores
from ballotry.plans.models import cluster_cities_by_result, score_suspicious_voters
from ballotry.sources.tables import read_tables
from tests.support import (
    make_candidates_df,
    collect_column,
    collect_rows,
    fetch_sql_rows,
    make_vote,
    make_voter,
    make_voters_df,
    make_votes_df,
)


def test_holdout_accuracy_meets_state_baseline_within_tolerance(spark, sample_dir):
    predictions_df = predict_choices(*read_tables(spark, sample_dir, "votes", "voters"))
    expected_sql = """
        SELECT voter_id, md5(voter_id) < '3', candidate_id, state
        FROM profiles LEFT JOIN first_ballots USING (voter_id)"""
    assert collect_rows(
        predictions_df, "voter_id", "held_out", "actual_id", "state"
    ) == fetch_sql_rows(sample_dir, expected_sql)

    rows = predictions_df.collect()
    train_rows = sorted(
        (row for row in rows if row.actual_id and not row.held_out),
        key=lambda row: row.actual_id,
    )
    holdout_rows = [row for row in rows if row.actual_id and row.held_out]
    overall_counts = Counter(row.actual_id for row in train_rows)
    counts_by_state = defaultdict(Counter)
    for row in train_rows:
        counts_by_state[row.state][row.actual_id] += 1
    baseline_correct = [
        (counts_by_state[row.state] or overall_counts).most_common(1)[0][0]
        == row.actual_id
        for row in holdout_rows
    ]
    baseline_accuracy = sum(baseline_correct) / len(holdout_rows)
    model_accuracy = sum(
        row.predicted_id == row.actual_id for row in holdout_rows
    ) / len(holdout_rows)

    assert all(
        row.predicted_id in overall_counts and 0 < row.confidence <= 1 for row in rows
    )
    assert evaluate_holdout_accuracy(predictions_df) == Accuracy(
        len(holdout_rows), model_accuracy, baseline_accuracy
    )
    assert model_accuracy >= baseline_accuracy - 0.02


def test_model_learns_from_features_other_than_state(spark):
    rng = random.Random(4)
    voters = [
        make_voter(
            f"v{n}",
            gender=rng.choice(["female", "male", None]),
            age=rng.randrange(19, 90),
        )
        for n in range(600)
    ]
    votes = [
        make_vote(row["id"], {"female": "x", "male": "y", None: ""}[row["gender"]])
        for row in voters
    ]
    unseen_voter = make_voter(
        "unseen", state="Elsewhere", city=None, gender="other", age=None
    )
    predictions_df = predict_choices(
        make_votes_df(spark, votes), make_voters_df(spark, [*voters, unseen_voter])
    )
    accuracy = evaluate_holdout_accuracy(predictions_df)
    assert accuracy.model == 1 and accuracy.baseline < 0.5
    assert predictions_df.dropna(subset=["predicted_id", "confidence"]).count() == 601


@pytest.mark.parametrize(
    ("votes", "guess"), [([make_vote("b", "x")], ("x", 1.0)), ([], (None, None))]
)
def test_prediction_handles_single_label_or_no_labels(spark, votes, guess):
    predictions_df = predict_choices(
        make_votes_df(spark, votes),
        make_voters_df(spark, [make_voter("b"), make_voter("c")]),
    )
    assert collect_rows(predictions_df, "predicted_id", "confidence") == [guess] * 2
    assert evaluate_holdout_accuracy(predictions_df) == Accuracy(0, None, None)


def test_cities_are_assigned_to_nearest_centroid(spark, sample_dir):
    counts_by_city = defaultdict(Counter)
    city_ballots_sql = """
        SELECT state, city, candidate_id
        FROM profiles JOIN first_ballots USING (voter_id)
        WHERE state || city NOT NULL"""
    for state, city, candidate_id in fetch_sql_rows(sample_dir, city_ballots_sql):
        counts_by_city[state, city][candidate_id] += 1
    candidate_ids = sorted(set().union(*counts_by_city.values()))
    city_totals = {
        city_key: counts.total()
        for city_key, counts in counts_by_city.items()
        if counts.total() >= 10
    }

    cities = cluster_cities_by_result(spark, sample_dir).collect()
    assert sorted(((row.state, row.city), row.ballots) for row in cities) == sorted(
        city_totals.items()
    )
    features = np.array(
        [
            [
                counts_by_city[row.state, row.city][candidate] / row.ballots
                for candidate in candidate_ids
            ]
            for row in cities
        ]
    )
    segments = np.array([row.segment for row in cities])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert [row.distance for row in cities] == pytest.approx(
        distances[np.arange(len(cities)), segments]
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98


@pytest.mark.parametrize(("choices", "segments"), [("", 0), ("xx", 1), ("xXxX.", 3)])
def test_cluster_count_is_capped_by_distinct_results(spark, choices, segments):
    residents = [
        (f"{city}-{n}", str(city), choice)
        for city, choice in enumerate(choices)
        for n in range(10 + city)
    ]
    residents += [(f"hamlet-{n}", "hamlet", "y") for n in range(9)]
    voters_df = make_voters_df(
        spark, [make_voter(voter_id, city=city) for voter_id, city, _ in residents]
    )
    clusters_df = cluster_cities(
        make_votes_df(
            spark, [make_vote(voter_id, choice) for voter_id, _, choice in residents]
        ),
        voters_df,
    )
    assert set(collect_column(clusters_df, "segment")) == set(range(segments))
    assert collect_column(clusters_df, "distance") == [0] * len(choices)


def test_models_handle_high_cardinality_candidate_ids(spark):
    voters_df = make_voters_df(
        spark, [make_voter(f"v{n}", city=f"c{n % 8}") for n in range(24_000)]
    )
    votes_df = make_votes_df(
        spark,
        [
            make_vote(f"v{n}", f"junk{n}" if n < 20_000 else "wxyz"[n % 4])
            for n in range(24_000)
        ],
    )
    cities = collect_rows(
        cluster_cities(votes_df, voters_df), "city", "segment", "distance"
    )
    assert [row[1] for row in cities[:4]] == [row[1] for row in cities[4:]] and len(
        {row[1] for row in cities}
    ) == 4
    assert [row[2] for row in cities] == pytest.approx([math.sqrt(5000) / 6000] * 8)
    predictions = collect_rows(
        predict_choices(votes_df, voters_df), "voter_id", "predicted_id", "confidence"
    )
    assert all(
        predicted_id == "wxyz"[int(voter_id[1:]) % 4] and 0.1 < confidence < 0.25
        for voter_id, predicted_id, confidence in predictions
    )


def test_injected_fraud_ranks_highest_with_expected_signal(spark):
    voters = [make_voter(f"v{n}") for n in range(300)] + [
        make_voter("stuck"),
        make_voter("too old", age=140),
    ]
    voters += [
        make_voter(f"ring{n}", email=" Ring@mail.example"[n % 2 :]) for n in range(4)
    ]
    votes = [make_vote(row["id"], "x") for row in voters[30:]] + [
        make_vote("stuck", "x")
    ] * 200
    ranked_rows = (
        compute_anomaly_scores(
            make_voters_df(spark, voters), make_votes_df(spark, votes)
        )
        .orderBy("place")
        .collect()
    )
    assert {row.voter_id: row.main_signal for row in ranked_rows[:5]} == {
        "stuck": "vote_count",
        **{f"ring{n}": "shared_contact" for n in range(4)},
    }
    assert ranked_rows[0].score > math.log2(len(voters)) and ranked_rows[-1].score < 1
    worst_quality_row = max(ranked_rows, key=lambda row: row.data_score)
    assert (worst_quality_row.voter_id, worst_quality_row.data_signal) == (
        "too old",
        "age_against_birth_date",
    )
    assert worst_quality_row.score == 0


def test_voters_with_most_votes_rank_as_most_suspicious(spark, sample_dir):
    scored_df = score_suspicious_voters(spark, str(Path(sample_dir).with_name("sf0.1")))
    top_by_vote_count = scored_df.orderBy(scored_df.vote_count.desc()).take(5)
    assert (
        top_by_vote_count[0].place == 1
        and max(row.place for row in top_by_vote_count) <= 10
    )


def test_every_voter_is_scored_once_and_ranked_by_score(spark, data_dir):
    scored_df = score_suspicious_voters(spark, data_dir)
    assert collect_rows(scored_df, "voter_id") == fetch_sql_rows(
        data_dir, "SELECT DISTINCT id FROM voters"
    )
    scores, ranks = map(np.array, zip(*scored_df.select("score", "place").collect()))
    assert list(ranks) == [1 + (scores > score).sum() for score in scores]


def test_raking_by_joins_matches_raking_by_windows(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "votes", "voters")
    window_rows, join_rows = (
        collect_rows(project_weighted_result(*tables, sweeps=2, few_cells=threshold))
        for threshold in (10**6, 0)
    )
    assert join_rows == [pytest.approx(row) for row in window_rows]


def test_share_intervals_match_reference_bootstrap(spark, data_dir):
    count_rows = fetch_sql_rows(
        data_dir,
        "SELECT voting_time, candidate_id, count(*) FROM counted_votes GROUP BY ALL",
    )
    voting_times, candidate_ids = (
        sorted({count_row[col_index] for count_row in count_rows})
        for col_index in (0, 1)
    )
    vote_counts = np.zeros((len(voting_times), len(candidate_ids)))
    for voting_time, candidate_id, count in count_rows:
        vote_counts[
            voting_times.index(voting_time), candidate_ids.index(candidate_id)
        ] = count
    totals = (
        np.random.default_rng(6).exponential(size=(20_000, len(voting_times)))
        @ vote_counts
    )
    shares = 100 * totals / totals.sum(axis=1, keepdims=True)

    intervals = collect_rows(
        bootstrap_share_intervals(
            *read_tables(spark, data_dir, "votes", "voters", "candidates"),
            replicates=2000,
        )
    )
    assert [row[:2] for row in intervals] == list(
        zip(candidate_ids, vote_counts.sum(axis=0))
    )
    for col_index, (_, count, share, low, high, lead_probability) in enumerate(
        intervals
    ):
        assert share == pytest.approx(100 * count / vote_counts.sum())
        # Both tolerances are about four standard errors at 2,000 replicates.
        assert [
            (shares[:, col_index] < bound).mean() for bound in (low, high)
        ] == pytest.approx([0.025, 0.975], abs=0.015)
        assert lead_probability == pytest.approx(
            (shares.argmax(axis=1) == col_index).mean(), abs=0.045
        )


def test_correlated_votes_within_batches_widen_confidence_interval(spark):
    def compute_interval_width(batch_size):
        votes_df = make_votes_df(
            spark,
            [make_vote(f"v{n}", "xy"[n // 200], n // batch_size) for n in range(400)],
        )
        row = bootstrap_share_intervals(
            votes_df, voters_df, make_candidates_df(spark, "x", "y")
        ).first()
        return row.high_pct - row.low_pct

    voters_df = make_voters_df(spark, [make_voter(f"v{n}") for n in range(400)])
    assert compute_interval_width(batch_size=50) > 4 * compute_interval_width(
        batch_size=1
    )
