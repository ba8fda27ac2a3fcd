"""Small edge-case tables with ties, nulls, duplicates, boundary values and a hot key in a third of the rows.

All data is synthetic, including the deliberately malformed documents.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import (
    document,
    make_message,
    person,
    make_reply,
    make_voter,
    write_tables,
)

IDS = ["", " ", "ID-1", "é", "é", "\U0001f600", "￮", *[f"id-{n}" for n in range(110)]]
CANDIDATE_IDS = ["c.1", "C.1", "ç2", "c3"]
STATES = ["North", "North", "north", "South ", "Ünder", "", None]
CITIES = ["Ash", "Ash", "Birch", "", None]
GENDERS = ["female", "male", "Female", None]
AGES = [-(2**31), 0, 18, 19, 21, 22, 29, 30, 44, 45, 59, 60, 2**31 - 1, None]
NAMES = [
    "Ann",
    "ann ",
    "Anne",
    "Änne",
    "An",
    "Nan",
    "Bo",
    "",
    "Annabella Wilhelmina Constantia",
    "Anabella Wilhelmina Konstantia",
]
BIRTH_DATES = [
    "1990-05-17T08:30:00.123Z",
    "1990-05-17T23:59:59.9Z",
    "2006-03-17T00:00:00.123456Z",
    "2006-03-18T00:00:00.1234567Z",
    "2004-02-29T10:00:00.000Z",
    "2003-02-29T10:00:00.000Z",
    "1990-05-17T25:00:00.000Z",
    "1990-05-17",
    "05/17/1990",
    "",
    None,
]
MALFORMED_DOCUMENTS = [
    None,
    "",
    " \t\r\n",
    "upstream closed",
    "<html></html>",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    '{"error":"quota"}',
    '{"results":null}',
    '{"results":[]}',
    '{"results":"none"}',
    '{"Results":[{}]}',
    json.dumps({"results": person()}),
    f"[{document(person())}]",
    document(person())[:-1],
    document(person())[:330],
    document(person()) + " and more",
    document(person()) * 2,
    document(person()).replace('"', "'"),
]

# Just before a DST transition: New York skipped from 02:00 to 03:00 on this date.
VOTING_START_TIME = datetime(2025, 3, 9, 1, 58)
TOPIC_START_TIME = datetime(2025, 3, 17, 21, 30)


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    messages = _random_messages(rng)
    candidates = [
        _random_voter(rng, cid) | {"picture_url": rng.choice(["b", "a", None])}
        for cid in CANDIDATE_IDS * 2
    ]
    return write_tables(
        output_dir,
        voters=_add_duplicates(
            rng, [_random_voter(rng, _random_id(rng)) for _ in range(330)]
        ),
        votes=_add_duplicates(
            rng, [_random_vote(rng) for _ in range(400)] + _make_bloc_votes()
        ),
        candidates=_add_duplicates(rng, candidates),
        partial_candidates=[make_voter("id-0")],
        voter_messages=messages,
        send_receipts=_add_duplicates(rng, _random_receipts(rng, messages)),
        checkpoint_offsets=_random_consumer_offsets(rng, messages),
        api_replies=[
            _random_reply(rng, number) for number in rng.sample(range(1000), 150)
        ],
    )


def _random_id(rng):
    return "id-0" if rng.random() < 1 / 3 else rng.choice(IDS)


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_voter(rng, voter_id):
    return make_voter(
        voter_id,
        first_name=rng.choice(NAMES),
        last_name=rng.choice(["Lee", "Lea", "LEE"]),
        full_name=rng.choice(["Ann Lee", "Bo Lea", None]),
        date_of_birth=rng.choice(BIRTH_DATES),
        gender=rng.choice(GENDERS),
        age=rng.choice(AGES),
        email=rng.choice(
            [
                f"m{rng.randrange(90)}@x.test",
                f" M{rng.randrange(90)}@X.test",
                "none@x.test",
                " ",
                None,
            ]
        ),
        phone_number=rng.choice(
            [f"({rng.randrange(200)})", f"{rng.randrange(200)}-", "000", "n/a", None]
        ),
        street=rng.choice(["Elm Row", 'Two\n"lines"', "", None]),
        city=rng.choice(CITIES),
        state=rng.choice(STATES),
    )


def _random_vote(rng):
    return {
        "voter_id": rng.choice(
            [_random_id(rng)] * 9 + [f"stranger-{rng.randrange(9)}"]
        ),
        "candidate_id": rng.choice([*CANDIDATE_IDS[:3] * 3, "nobody", ""]),
        "voting_time": VOTING_START_TIME
        + timedelta(days=rng.choice([0, 0, 1, 6, 7]), seconds=60 * rng.randrange(70)),
    }


def _make_bloc_votes():
    last_day = VOTING_START_TIME + timedelta(days=7)
    return [
        {
            "voter_id": f"id-{n}",
            "candidate_id": candidate_id,
            "voting_time": last_day + timedelta(hours=hours),
        }
        for hours, (candidate_id, voter_count) in enumerate(
            [("c.1", 5), ("c.1", 4), ("ç2", 6), ("nobody", 5), ("c.1", 7)], 3
        )
        for n in range(voter_count)
    ]


def _random_person(rng):
    if rng.random() < 0.06:
        return rng.choice([None, 5, "", [person()], {}, json.dumps(person())])
    edge_case_fields = rng.choice(
        [{}] * 20
        + [
            {"login": None},
            {"login__uuid": None},
            {"login__uuid": 77},
            {"name": "Ann"},
            {"name__last": None},
        ]
        + [
            {"location": []},
            {"location__postcode": "Q4 7ZX"},
            {"location__street__number": "7b"},
            {"gender": True},
        ]
        + [
            {"location__street__number": 7.5},
            {"picture": None},
            {"Extra": {"a.b": {"c": [1]}, "": 2**40}},
            {"dob": {}},
        ]
    )
    fields = {
        "name__first": rng.choice(NAMES),
        "dob__date": rng.choice(BIRTH_DATES),
        "location__street__name": rng.choice(
            ["Elm Row"] * 5 + ['Two\n"lines" ', "", None, "long " * 8000]
        ),
        "location__state": rng.choice(["North"] * 9 + STATES),
    }
    return person(
        _random_id(rng),
        rng.choice([34] * 12 + AGES + ["33", 33.0, 22.9, 21.5, 2**31]),
        **fields,
        **edge_case_fields,
    )


def _random_document(rng):
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_DOCUMENTS)
    payload = json.loads(
        document(*[_random_person(rng) for _ in range(rng.choice([1, 1, 1, 2, 5]))])
    )
    return json.dumps(
        payload,
        indent=rng.choice([None, 1]),
        sort_keys=rng.random() < 0.3,
        ensure_ascii=rng.random() < 0.5,
    )


def _random_messages(rng):
    duplicate_payload = document(person("id-0"))
    rows = []
    for partition, count in ((0, 150), (1, 60), (7, 20)):
        offset, timestamp = rng.randrange(50), TOPIC_START_TIME
        for _ in range(count):
            offset += rng.choice([1] * 8 + [2, 40])
            timestamp += timedelta(
                milliseconds=rng.choice([0, 1, 999, 30_000, 300_000, 300_001])
            )
            lateness = timedelta(
                milliseconds=rng.choice([0] * 8 + [600_000, 600_001, 9_000_000])
            )
            rows.append(
                make_message(
                    offset,
                    (
                        duplicate_payload
                        if rng.random() < 1 / 3
                        else _random_document(rng)
                    ),
                    timestamp - lateness,
                    partition,
                )
            )
    rows += [
        make_message(offset, text, TOPIC_START_TIME, partition=9)
        for offset, text in enumerate(MALFORMED_DOCUMENTS)
    ]
    rng.shuffle(rows)
    return rows


def _random_receipts(rng, messages):
    rows = []
    for message in rng.choices(messages, k=300) + messages[:1] * 150:
        delay = timedelta(
            microseconds=rng.choice(
                [-1500, 0, 1999, 59_000_000, 60_000_000, 60_000_001, 900_000_000]
            )
        )
        rows.append(
            {
                "logged_at": message["msg_time"] + delay,
                "topic": rng.choice(["signups"] * 9 + [None]),
                "partition_id": rng.choice([message["partition_id"]] * 18 + [3, None]),
                "msg_offset": rng.choice(
                    [message["msg_offset"]] * 18 + [message["msg_offset"] + 1, None]
                ),
                "error_text": rng.choice([None] * 9 + ["timed out", ""]),
            }
        )
    return rows


def _random_consumer_offsets(rng, messages):
    rows = []
    for partition in (0, 1, 4):
        for batch_id in sorted(rng.sample(range(60), 25)):
            planned_at = rng.choice(messages)["msg_time"]
            is_committed = batch_id < 40 and partition != 1 and rng.random() < 0.9
            rows.append(
                {
                    "batch_id": batch_id,
                    "partition_id": partition,
                    "next_offset": 6 * batch_id + rng.randrange(9),
                    "planned_at": planned_at,
                    "committed_at": (
                        planned_at + timedelta(microseconds=rng.randrange(10**7))
                        if is_committed
                        else None
                    ),
                }
            )
    return rows


def _random_reply(rng, number):
    status = rng.choice([200] * 8 + [404, None])
    row = make_reply(
        number, _random_document(rng), status, date(2025, 3, rng.choice([8, 9]))
    )
    return row | {
        "elapsed_ms": (
            None if status is None else rng.choice([None, 5, 5, 20, rng.randrange(900)])
        )
    }
