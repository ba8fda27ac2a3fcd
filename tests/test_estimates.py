"""Tests that compare approximate aggregations with exact results."""

import pytest

from ballotry.plans.monitoring import approx_delivery_delay
from ballotry.plans.reports import approx_cumulative_voters, approx_distinct_voters
from ballotry.reports import estimates
from tests.support import collect_rows, fetch_sql_rows, make_vote, make_votes_df

SECONDS_PER_DAY = 86_400


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_registered_ids_are_estimated_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT if(grouping(state) = 1, 'total', 'state'), state, count(*), count(DISTINCT id)
        FROM voters GROUP BY ROLLUP (state)"""
    expected = [
        (*row[:3], about(row[3])) for row in fetch_sql_rows(data_dir, exact_sql)
    ]
    assert collect_rows(approx_distinct_voters(spark, data_dir)) == expected


def test_sketch_estimate_stays_accurate_at_high_cardinality(spark):
    voters_df = spark.range(900_000).selectExpr(
        "CAST(id % 600000 AS STRING) AS id", "CAST(id % 2 AS STRING) AS state"
    )
    estimated = collect_rows(
        estimates.estimate_registered_by_state(voters_df), "approx_voters"
    )
    assert estimated == [(about(300_000),), (about(300_000),), (about(600_000),)]


def test_daily_weekly_and_cumulative_voters_are_estimated_within_five_percent(
    spark, data_dir
):
    exact_sql = """
        SELECT
            candidate_id, vote_date,
            count(*) FILTER (CAST(voting_time AS DATE) = vote_date),
            count(DISTINCT voter_id) FILTER (CAST(voting_time AS DATE) = vote_date),
            count(DISTINCT voter_id) FILTER (CAST(voting_time AS DATE) BETWEEN vote_date - 6 AND vote_date),
            count(DISTINCT voter_id) FILTER (CAST(voting_time AS DATE) <= vote_date)
        FROM (SELECT DISTINCT candidate_id, CAST(voting_time AS DATE) AS vote_date FROM votes)
        JOIN votes USING (candidate_id)
        GROUP BY ALL"""
    expected = [
        (*row[:3], *map(about, row[3:])) for row in fetch_sql_rows(data_dir, exact_sql)
    ]
    assert collect_rows(approx_cumulative_voters(spark, data_dir)) == expected


def test_store_daily_sketches_overwrites_only_dates_in_input(spark, tmp_path):
    table = estimates.daily_sketches_table(spark, tmp_path)
    estimates.store_daily_sketches(
        make_votes_df(
            spark,
            [make_vote("", "x"), make_vote("withdrawn", "y", 7 * SECONDS_PER_DAY)],
        ),
        table,
    )
    estimates.store_daily_sketches(
        make_votes_df(
            spark,
            [
                make_vote("a", "x", 6 * SECONDS_PER_DAY),
                make_vote("b", "x", 7 * SECONDS_PER_DAY),
            ],
        ),
        table,
    )
    report_df = estimates.estimate_cumulative_voters(table.read())
    assert [row[2:] for row in collect_rows(report_df)] == [
        (1, 1, 1, 1),
        (1, 1, 2, 2),
        (1, 1, 2, 3),
    ]


@pytest.mark.parametrize("where", ["id < 100", "id >= 99900", "id % 1000 = 0"])
def test_finds_heavy_hitter_at_threshold_regardless_of_partition_distribution(
    spark, where
):
    votes_df = spark.range(100_000, numPartitions=5).selectExpr(
        f"if({where}, '', CAST(id AS STRING)) AS voter_id"
    )
    assert collect_rows(estimates.find_heavy_hitters(votes_df)) == [("", 100, 100_000)]


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT CAST(msg_time AS DATE), list(delay)
        FROM (
            SELECT msg_time, CAST(trunc((epoch_us(min(logged_at)) - epoch_us(msg_time)) / 1000) AS BIGINT) AS delay
            FROM voter_messages JOIN send_receipts USING (partition_id, msg_offset)
            GROUP BY partition_id, msg_offset, msg_time
        ) GROUP BY ALL"""
    delays_by_date = dict(fetch_sql_rows(data_dir, exact_sql))
    report = collect_rows(approx_delivery_delay(spark, data_dir))
    assert [row[:2] for row in report] == [
        (day, len(delays)) for day, delays in delays_by_date.items()
    ]
    for day, n, *quantiles in report:
        delays = delays_by_date[day]
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays
            assert sum(delay < value for delay in delays) <= (q + 0.005) * n
            assert sum(delay <= value for delay in delays) >= (q - 0.005) * n
