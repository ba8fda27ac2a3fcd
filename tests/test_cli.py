"""End-to-end CLI tests, from replies in the landing area through to reports."""

from datetime import date

import pytest

from ballotry.cli import main
from ballotry.schemas import CONSUMER_OFFSET_SCHEMA, REPLY_SCHEMA
from ballotry.session import create_local_df
from ballotry.sources.landing import LandingArea
from ballotry.sources.topics import FolderTopic
from tests.support import (
    SECRET,
    START_TIME,
    collect_column,
    document,
    delete_last_commit,
    person,
    make_reply,
    make_vote,
    make_voter,
    write_rows,
    write_tables,
)


def test_individual_stages_and_daily_run_share_progress(spark, tmp_path, capsys):
    rows = [
        make_reply(n, document(person(f"p{n}")), run_date=date(2025, 3, 1 + n // 4))
        for n in range(6)
    ]
    LandingArea(spark, tmp_path / "landing").land(
        create_local_df(spark, rows, REPLY_SCHEMA)
    )
    store_args = ["--store", f"{tmp_path}/store", "--database", "command_line"]
    reply_args = ["--replies", f"{tmp_path}/landing"]
    topic_args = ["--topic-folder", f"{tmp_path}/topic"]
    work_args = ["--work", f"{tmp_path}/work"]
    data_args = ["--data", f"{tmp_path}/data"]

    main(["create-store", *store_args])
    main(["top-up", *store_args, *reply_args, "--candidates", "2"])
    main(["publish", *topic_args, *reply_args, *work_args, "--date", "2025-03-01"])
    main(["stream", *store_args, *topic_args, *work_args, "--until-caught-up"])
    assert (
        capsys.readouterr().out
        == "Added 2 candidates; 0 still missing\n4 messages published\n"
    )
    assert spark.table("command_line.votes").count() == 4

    main(["daily-run", *store_args, *topic_args, *reply_args, *work_args])
    main(["repair", *store_args])
    main(["compact", *store_args])
    main(["export", *store_args, *data_args])
    main(["run", "candidate_tally", *data_args, "--output", f"{tmp_path}/of-export"])
    main(["run", "candidate_tally", *store_args, "--output", f"{tmp_path}/in-place"])
    main(["keep-archive", *store_args, *topic_args, *work_args, "--until-caught-up"])
    main(["erase-minors", *store_args])
    main(["refresh-dashboard", *store_args])
    tally_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("of-export", "in-place")
    ]
    for df in [*tally_dfs, spark.table("command_line.leaderboard")]:
        assert (
            collect_column(df, "candidate_id"),
            sum(collect_column(df, "vote_count")),
        ) == (["p0", "p1", "p2"], 6)
    assert spark.table("command_line.archive").count() == 6


def test_relay_publishes_each_landed_reply_exactly_once(spark, tmp_path):
    landing = LandingArea(spark, tmp_path / "landing")
    topic = FolderTopic(spark, tmp_path / "topic", "signups")
    args = [
        "--replies",
        landing.folder.path,
        "--topic-folder",
        topic.folder.path,
        "--work",
        str(tmp_path),
    ]
    for day in (1, 2):
        rows = [
            make_reply(day, f"day {day}", run_date=date(2025, 3, day)),
            make_reply(-day, "busy", 503, date(2025, 3, day)),
        ]
        landing.land(create_local_df(spark, rows, REPLY_SCHEMA))
        main(["relay", *args, "--until-caught-up"])
    delete_last_commit(tmp_path / "relay-checkpoint")
    main(["relay", *args, "--until-caught-up"])
    assert collect_column(topic.read(), "msg_value") == [b"day 1", b"day 2"]


def test_backfill_loads_only_requested_dates(spark, tmp_path):
    rows = [
        make_reply(day, document(person(f"p{day}")), run_date=date(2025, 3, day))
        for day in (1, 2)
    ]
    LandingArea(spark, tmp_path / "landing").land(
        create_local_df(spark, rows, REPLY_SCHEMA)
    )
    store_args = ["--store", f"{tmp_path}/store", "--database", "backfilled"]
    main(["create-store", *store_args])
    main(
        [
            "backfill",
            *store_args,
            "--replies",
            f"{tmp_path}/landing",
            "--work",
            f"{tmp_path}/work",
            "--date",
            "2025-03-02",
        ]
    )
    assert collect_column(spark.table("backfilled.voters"), "id") == ["p2"]


def test_lists_plans_with_descriptions(spark, capsys):
    main(["plans"])
    assert (
        "lead_changes: The moments at which another candidate took the overall lead."
        in capsys.readouterr().out
    )


@pytest.fixture(scope="module")
def election(spark, tmp_path_factory):
    """Return the CLI arguments for a completed daily run with one candidate, two sign-ups and one rejected record."""
    base_dir = tmp_path_factory.mktemp("election")
    bodies = [
        document(person("p0")),
        document(person("p1")),
        document(person("no age", None)),
    ]
    write_rows(
        base_dir / "replies.parquet",
        [make_reply(reply_id, body) for reply_id, body in enumerate(bodies)],
        REPLY_SCHEMA,
    )
    arg_groups = {
        "store": ["--store", f"{base_dir}/store", "--database", "finished_run"],
        "topic": ["--topic-folder", f"{base_dir}/topic", "--partitions", "1"],
        "replies": ["--replies", f"{base_dir}/replies.parquet", "--candidates", "1"],
        "work": ["--work", f"{base_dir}/work"],
    }
    main(["daily-run", *sum(arg_groups.values(), [])])
    return arg_groups


@pytest.mark.parametrize(
    ("command", "source", "view", "shown"),
    [
        ("watch-votes", "store", "standings", "|state|Northmark|p0"),
        ("watch-votes", "store", "vote-rate", "|p0"),
        ("watch-votes", "store", "repeat-alerts", "|distinct_votes|"),
        ("watch-topic", "topic", "sessions", "|3 "),
        ("watch-topic", "topic", "lateness", "|3 "),
        ("watch-topic", "topic", "confirmations", "|true "),
    ],
)
def test_streaming_view_processes_backlog_and_prints_results(
    election, capsys, command, source, view, shown
):
    main([command, view, *election[source], *election["work"], "--until-caught-up"])
    assert shown in capsys.readouterr().out


def test_republish_includes_readmitted_voters(election, tmp_path, capsys):
    main(["readmit", *election["store"], *election["topic"], *election["work"]])
    main(
        [
            "republish",
            *election["store"],
            "--topic-folder",
            f"{tmp_path}/topic",
            "--work",
            f"{tmp_path}/work",
        ]
    )
    assert capsys.readouterr().out == "Readmitted 1 voters\n3 messages published\n"


def test_stream_resumes_from_committed_consumer_offsets(spark, election, tmp_path):
    offset_row = {
        "batch_id": 0,
        "partition_id": 0,
        "next_offset": 1,
        "planned_at": START_TIME,
        "committed_at": START_TIME,
    }
    write_rows(tmp_path / "offsets.parquet", [offset_row], CONSUMER_OFFSET_SCHEMA)
    store_args = ["--store", f"{tmp_path}/store", "--database", "successor"]
    main(["create-store", *store_args])
    main(["top-up", *store_args, *election["replies"]])
    args = [
        "--work",
        f"{tmp_path}/work",
        "--take-over",
        f"{tmp_path}/offsets.parquet",
        "--until-caught-up",
    ]
    main(["stream", *store_args, *election["topic"], *args])
    assert collect_column(spark.table("successor.votes"), "voter_id") == ["p1"]


@pytest.mark.parametrize("form", ["flat", "redacted"])
def test_archive_includes_every_person_and_excludes_credentials(
    spark, election, tmp_path, form
):
    main(["archive", form, *election["topic"], "--output", f"{tmp_path}/archive"])
    rows = spark.read.parquet(f"{tmp_path}/archive").collect()
    assert len(rows) == 3 and SECRET not in str(rows)


def test_plan_writes_tables_to_work_directory(spark, tmp_path):
    args = [
        "--data",
        write_tables(tmp_path, voters=[make_voter("a")] * 2),
        "--work",
        f"{tmp_path}/work",
    ]
    main(["run", "dedup_stored_voters", *args])
    assert collect_column(spark.read.parquet(f"{tmp_path}/work/voters"), "copies") == [
        2
    ]
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(["run", "candidate_tally", *args])


def test_refresh_tally_skips_and_reports_duplicate_load(spark, tmp_path, capsys):
    load_path = (
        write_tables(tmp_path, votes=[make_vote("a", "x")] * 7) + "/votes.parquet"
    )
    for is_duplicate in (False, True):
        main(
            [
                "refresh-tally",
                "--load",
                load_path,
                "--load-id",
                "morning",
                "--work",
                f"{tmp_path}/work",
            ]
        )
        stdout = capsys.readouterr().out
        assert "|7 " in stdout and ("merged before" in stdout) == is_duplicate
