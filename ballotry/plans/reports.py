"""Reports on the stored votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotry.plans.workspace import Workspace
from ballotry.reports import (
    breakdowns,
    dashboard,
    estimates,
    publication,
    results,
    turnout,
)
from ballotry.schemas import VOTE_SCHEMA
from ballotry.sources.tables import read_table, read_tables


def candidate_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored votes per candidate, with vote share, rank and gap to the leader."""
    return results.tally_votes(*read_tables(spark, data_dir, "votes", "candidates"))


def certified_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final result, counting one valid vote per registered adult."""
    return results.compute_certified_result(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leader, runner-up and margin for each state."""
    return results.find_state_leaders(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moments at which another candidate took the overall lead."""
    return results.find_lead_changes(
        *read_tables(spark, data_dir, "votes", "candidates")
    )


def vote_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions from first to last candidate among voters who voted more than once."""
    return results.summarize_vote_switches(read_table(spark, data_dir, "votes"))


def publishable_city_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return certified results per city, pooling small and unanimous cities to protect ballot secrecy."""
    return publication.pool_city_results(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def vote_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's vote share per state alongside their overall share."""
    return breakdowns.shares_by_state(*read_tables(spark, data_dir, "votes", "voters"))


def votes_by_state_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each candidate's votes by state and gender, with subtotals and a total."""
    return breakdowns.tally_by_state_and_gender(
        *read_tables(spark, data_dir, "votes", "voters")
    )


def votes_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each candidate's votes by age band."""
    return breakdowns.tally_by_age_band(
        *read_tables(spark, data_dir, "votes", "voters")
    )


def top_cities_per_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's top ten cities by supporter count."""
    return breakdowns.top_cities(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def hourly_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes and first-time voters per hour, with running totals."""
    return turnout.by_hour(read_table(spark, data_dir, "votes"))


def turnout_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of registered voters who voted, per city, per state and overall."""
    return turnout.by_place(*read_tables(spark, data_dir, "votes", "voters"))


def distinct_voters_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct voter counts by day, by candidate, by both and overall."""
    return turnout.distinct_voters(read_table(spark, data_dir, "votes"))


def approx_distinct_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct registered voter IDs, per state and overall."""
    return estimates.estimate_registered_by_state(read_table(spark, data_dir, "voters"))


def approx_cumulative_voters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store sketches per day and candidate and use them to estimate daily, weekly and cumulative distinct voters."""
    sketches = estimates.daily_sketches_table(
        spark, Workspace(spark, "sketches", work_dir).path("daily")
    )
    estimates.store_daily_sketches(read_table(spark, data_dir, "votes"), sketches)
    return estimates.estimate_cumulative_voters(sketches.read())


def approx_heavy_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as stuck clients: voter IDs with at least 0.1% of all votes."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "votes"))


def dashboard_extract(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the denormalized dashboard table, partitioned by vote date, and read it back through the catalog."""
    store = Workspace(spark, "dashboard", work_dir).store()
    store.create_database()
    extract = dashboard.extract_table(store)
    dashboard.refresh_extract(
        *read_tables(spark, data_dir, "votes", "voters", "candidates"), extract
    )
    return spark.table(extract.name).select(
        *VOTE_SCHEMA.names,
        "vote_date",
        *dashboard.EXTRACT_SCHEMA.names[len(VOTE_SCHEMA) :],
    )


def dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart data for the dashboard's results and electorate pages."""
    return dashboard.build_chart_data(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )
