"""Tests for decoding raw payloads into voters, candidates and rejected records. Malformed documents are synthetic."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ballotry.functions.json_text import is_well_formed
from ballotry.functions.persons import voter_to_json
from ballotry.ingest.archive import flat_archive
from ballotry.ingest.candidates import screen_replies
from ballotry.ingest.signups import (
    filter_accepted,
    eligible_voters,
    flatten_persons,
    filter_rejected,
    triage,
)
from ballotry.monitoring.service import detect_schema_drift
from ballotry.plans.streams import quarantine_messages
from ballotry.schemas import TEXT, VOTER_SCHEMA, build_schema
from ballotry.session import create_local_df
from tests.awkward import MALFORMED_DOCUMENTS
from tests.support import (
    SECRET,
    collect_column,
    document,
    make_messages_df,
    person,
    make_replies_df,
    collect_rows,
    fetch_sql_rows,
    make_voter,
    make_voters_df,
)


def test_decodes_person_into_voter_row(spark):
    (row,) = eligible_voters(make_messages_df(spark, document(person("p1")))).collect()
    metadata = {
        "partition_id": 0,
        "msg_offset": 0,
        "person_index": 0,
        "msg_time": datetime(2025, 3, 15),
    }
    assert row.asDict() == metadata | make_voter(
        "p1", email="ada@mail.example", phone_number="(555) 010-0100"
    )


def test_eligibility_requires_json_integer_age_over_18(spark):
    ages = [18, 19, "33", 33.0, 33.5, 2**31 - 1, 2**31, True, [33], None]
    messages_df = make_messages_df(
        spark, document(*[person(repr(age), age) for age in ages])
    )
    assert collect_rows(eligible_voters(messages_df), "person_index", "age") == [
        (1, 19),
        (5, 2**31 - 1),
    ]


def test_malformed_documents_yield_no_voters(spark):
    assert (
        eligible_voters(
            make_messages_df(spark, *MALFORMED_DOCUMENTS, b"\xff\xfe")
        ).count()
        == 0
    )


def test_sentinel_injection_is_rejected_as_malformed(spark):
    valid_json = document(person())
    injected = [
        valid_json + ',{"sealed":true}] junk',
        valid_json + ',{"sealed":true}]} junk',
        '],"wrapped":[' + valid_json,
    ]
    triaged_df = triage(make_messages_df(spark, *injected))
    assert (
        collect_column(filter_rejected(triaged_df), "reason") == ["malformed"] * 3
        and filter_accepted(triaged_df).count() == 0
    )
    assert detect_schema_drift(make_messages_df(spark, *injected)).count() == 0


@pytest.mark.parametrize("neighbour", ["", ", 5"], ids=["regular", "misshapen"])
def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark, neighbour):
    values = [
        "-69.8240",
        "0.0001",
        "12345678.5",
        "1.10",
        "1e3",
        "1e0",
        "2E+400",
        "-0",
        "-0.0",
        "7",
        "9" * 40,
        "true",
    ]
    values += [json.dumps(text) for text in ('"phone":1.50,', ":1.50,", "1.50")]
    template = '{"results":[{"ph\\u006fne" :\n%s ,"location":{"coordinates":{"latitude":%s}}}%s],"info":{"version":%s}}'
    # Put the value in only one field per document so that other fields cannot affect how it is parsed.
    cases = [
        [value if index == target_index else '"x"' for index in range(3)]
        for value in values
        for target_index in range(3)
    ]
    malformed = [[value, 1, 1] for value in ("01.5", "1.", "1.5.5")]
    payloads = [
        template % (phone, latitude, neighbour, version)
        for phone, latitude, version in cases + malformed
    ]
    expected_by_literal = {
        value: json.loads(value, parse_float=str, parse_int=str)
        for value in [*values, '"x"']
    }
    expected_by_literal["true"] = "true"
    archive_df = flat_archive(make_messages_df(spark, *payloads)).where(
        "person_index = 0"
    )
    actual = collect_rows(
        archive_df,
        "msg_offset",
        "phone",
        "location_coordinates_latitude",
        "info_version",
    )
    assert actual == [
        (offset, *map(expected_by_literal.get, case))
        for offset, case in enumerate(cases)
    ]


def test_schema_mismatch_in_one_person_does_not_affect_others(spark):
    invalid_persons = [
        5,
        None,
        "",
        [person("nested")],
        json.dumps(person("spelt")),
        person("flat", name="Ada"),
    ]
    payload = document(
        person("before"),
        *invalid_persons,
        person("after", location__postcode="Q4 7ZX", picture=3),
    )
    assert collect_rows(
        eligible_voters(make_messages_df(spark, payload)), "person_index", "id"
    ) == [(0, "before"), (7, "after")]


def test_null_street_defaults_to_empty_and_null_name_yields_null_full_name(spark):
    replies_df = make_replies_df(
        spark, document(person(name__last=None, location__street=None))
    )
    assert collect_rows(
        flatten_persons(replies_df, col("body"), keep=[]), "full_name", "street"
    ) == [(None, "")]


def test_is_well_formed_matches_strict_json_parser(spark):
    valid_json = '{"a":[1,{"b":"x\\"y"},null],"c":-0.5e3}'
    mutated = [
        valid_json[:i] + replacement + valid_json[i + 1 :]
        for i in range(len(valid_json))
        for replacement in ("", "]", "}", ",")
    ]
    texts = [
        *mutated,
        *[valid_json[:i] for i in range(len(valid_json))],
        f" {valid_json}\n",
        valid_json + "]",
        "1,2",
        "NaN",
        "01",
    ]

    def is_valid_json(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    df = create_local_df(
        spark, [{"text": text} for text in texts], build_schema(text=TEXT)
    )
    assert dict(df.select("text", is_well_formed(col("text"))).collect()) == {
        text: is_valid_json(text) for text in texts
    }


def test_triage_reports_first_rejection_reason_and_silently_drops_minors(spark):
    persons = [
        None,
        person(None, "old"),
        person(name__first=None, age=None),
        person(age="33"),
        person(age=17),
        person(),
    ]
    triaged_df = triage(
        make_messages_df(
            spark, None, " \n", "{", "[]", '{"results":[]}', document(*persons)
        )
    )
    assert collect_rows(
        filter_rejected(triaged_df), "msg_offset", "person_index", "reason"
    ) == [
        (0, -1, "empty"),
        (1, -1, "empty"),
        (2, -1, "malformed"),
        (3, -1, "no_results"),
        (5, 0, "missing_id"),
        (5, 1, "missing_id"),
        (5, 2, "missing_name"),
        (5, 3, "bad_age"),
    ]
    assert collect_column(filter_accepted(triaged_df), "person_index") == [5]


def test_quarantine_contains_all_rejected_records_without_credentials(spark, data_dir):
    rejected_df = quarantine_messages(spark, data_dir)
    expected_sql = r"""
        SELECT partition_id, msg_offset, person_index, reason, msg_time, octet_length(msg_value)
        FROM (
            SELECT partition_id, msg_offset, -1 AS person_index, CASE
                WHEN regexp_full_match(coalesce(text, ''), '\s*') THEN 'empty'
                WHEN document IS NULL THEN 'malformed'
                WHEN results IS NULL THEN 'no_results' END AS reason
            FROM message_documents
            UNION ALL
            SELECT partition_id, msg_offset, person_index, CASE
                WHEN id IS NULL THEN 'missing_id'
                WHEN full_name IS NULL THEN 'missing_name'
                WHEN age IS NULL THEN 'bad_age' END
            FROM message_persons
        ) JOIN voter_messages USING (partition_id, msg_offset)
        WHERE reason IS NOT NULL"""
    assert collect_rows(rejected_df.drop("payload")) == fetch_sql_rows(
        data_dir, expected_sql
    )

    secrets_sql = r"""
        SELECT DISTINCT unnest(regexp_extract_all(text, '(password|salt|md5|sha1|sha256)\W+([\w-]{8,})', 2))
        FROM message_documents"""
    payloads = "\n".join(filter(None, collect_column(rejected_df, "payload")))
    assert [
        secret
        for (secret,) in fetch_sql_rows(data_dir, secrets_sql)
        if f'"{secret}"' in payloads
    ] == []
    assert SECRET not in payloads


def test_flat_archive_keeps_null_persons_and_excludes_credentials(spark):
    archive_df = flat_archive(
        make_messages_df(spark, document(None, person(location__postcode=1.5)))
    )
    assert collect_rows(
        archive_df,
        "person_index",
        "location_postcode",
        "location_street_number",
        "info_results",
    ) == [
        (0, None, None, 2),
        (1, None, 12, 2),
    ]
    assert SECRET not in str(archive_df.collect())


@pytest.mark.parametrize(
    ("verdict", "persons"),
    [
        ("no_person", [None]),
        ("bad_age", [person(age="30"), person(age=None), person(age=True), 5]),
        ("too_young", [person(age=21), person(None, 21.99)]),
        ("missing_required", [person(None), person(name__last=None, dob__date=None)]),
        (
            "bad_birth_date",
            [
                person(dob__date=text)
                for text in (
                    None,
                    "1990-05-17",
                    "1990-02-30T08:30:00.123Z",
                    "1990-05-17T24:00:00.000Z",
                    "1990-05-17T08:30:00Z",
                    "1990-05-17T08:30:00.1234567Z",
                    "1990-05-17T08:30:00.123Z\n",
                )
            ],
        ),
        (
            "eligible",
            [
                person(age=22),
                person(age=22.5),
                person(name__last="", dob__date="2000-02-29T23:59:59.1Z"),
            ],
        ),
    ],
)
def test_candidate_verdicts(spark, verdict, persons):
    replies_df = make_replies_df(
        spark,
        *[document(first_person, person("second in line")) for first_person in persons],
    )
    assert collect_column(screen_replies(replies_df), "verdict") == [verdict] * len(
        persons
    )


def test_normalizes_candidate_street_birth_date_and_age(spark):
    house_numbers = [7, "7b", 7.5, None]
    replies_df = make_replies_df(
        spark,
        *[
            document(person(age=40.9, location__street__number=number))
            for number in house_numbers
        ],
    )
    assert collect_rows(
        screen_replies(replies_df), "reply_id", "street", "date_of_birth", "age"
    ) == [
        (0, "7 Elm Row", "1994-05-17", 40),
        (1, "7b Elm Row", "1994-05-17", 40),
        (2, None, "1994-05-17", 40),
        (3, None, "1994-05-17", 40),
    ]


def test_schema_drift_handles_deep_nesting_and_distinguishes_integers_from_floats(
    spark,
):
    nested = 1
    for _ in range(12):
        nested = {"d": nested}
    drifted_record = {
        "deep": nested,
        "whole": 33.0,
        "huge": 10**25,
        "dob": {"age": None},
        "nat": 1,
    }
    drifted_record |= {"vast": 10**40, "key 1234": "5678"}
    payloads = (
        document(drifted_record),
        '{"results":[{"twice":1,"twice":2,"power":1e2,"long":10000000000000000000.0}]}',
    )
    report = {
        row.field_path: (row.json_type, row.verdict)
        for row in detect_schema_drift(make_messages_df(spark, *payloads)).collect()
    }
    assert (
        report["deep" + ".d" * 12]
        == report["huge"]
        == report["twice"]
        == ("integer", "undeclared")
    )
    assert (
        report["whole"] == report["power"] == report["long"] == ("number", "undeclared")
    )
    assert (report["vast"], report["key 1234"]) == (
        ("integer", "undeclared"),
        ("string", "undeclared"),
    )
    assert (report["dob"], report["dob.age"]) == (("object", "ok"), ("null", "ok"))
    assert report["nat"] == ("integer", "mistyped")


_TEXT = st.text(max_size=12)
_VOTERS = st.fixed_dictionaries(
    dict.fromkeys(VOTER_SCHEMA.names, st.none() | _TEXT)
    | {
        "id": _TEXT,
        "first_name": _TEXT,
        "last_name": _TEXT,
        "age": st.none() | st.integers(-(2**31), 2**31 - 1),
    }
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(_VOTERS, min_size=5, max_size=20))
def test_voter_json_round_trip(spark, rows):
    json_df = make_voters_df(spark, rows).select(voter_to_json().alias("text"))
    expected = [
        row
        | {
            "full_name": f"{row['first_name']} {row['last_name']}",
            "street": row["street"] or "",
        }
        for row in rows
    ]
    assert collect_rows(
        flatten_persons(json_df, col("text"), keep=[]), *VOTER_SCHEMA.names
    ) == collect_rows(make_voters_df(spark, expected))
