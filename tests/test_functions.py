"""Tests for column expressions. All credentials in this module are fake."""

import hashlib
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ballotry.functions import times
from ballotry.schemas import TEXT, TIME, build_schema
from ballotry.session import create_local_df
from tests.support import document


def evaluate(spark, column_fn, values, data_type=TEXT):
    df = create_local_df(
        spark, [{"value": value} for value in values], build_schema(value=data_type)
    )
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


REDACTION_CASES = {
    '{"password":"a","x":1}': '{"password":"***","x":1}',
    '{"a":{"salt" :\n "b\\"c\\\\","md5":""}}': '{"a":{"salt" :\n "***","md5":"***"}}',
    '{"sha256":"cut o': '{"sha256":"***"',
    '{"sha1":"cut at an escape\\': '{"sha1":"***"',
    '{"p\\u0061ssword":"a"}': '{"p\\u0061ssword":"***"}',
    '{"password":"' + 'x\\"' * 200_000 + '"}': '{"password":"***"}',
}
NOT_CREDENTIALS = [
    '{"Password":"a","password2":"b","my password":"c","x\\"salt":"d"}',
    '{"note":"\\"password\\":\\"a\\"","kind":"salt","md5":null}',
    '{"password":',
    "",
    None,
]


def test_timestamp_truncation_handles_dst_gap_and_pre_epoch_values(strained):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    seconds = evaluate(strained, times.whole_second, timestamps, TIME)
    hours = evaluate(
        strained, lambda col: times.time_bucket_start(col, times.HOUR), timestamps, TIME
    )
    assert seconds == [timestamp.replace(microsecond=0) for timestamp in timestamps]
    assert hours == [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]


def test_to_utc_ntz_is_independent_of_session_time_zone(strained):
    dst_overlap_timestamps = ["2025-11-02T05:30:00.000001Z", "2025-11-02T06:30:00Z"]
    assert evaluate(
        strained,
        lambda col: times.to_utc_ntz(col.cast("timestamp")),
        dst_overlap_timestamps,
    ) == [
        datetime(2025, 11, 2, 5, 30, 0, 1),
        datetime(2025, 11, 2, 6, 30),
    ]


def test_millis_between_truncates_toward_zero(spark):
    end_times = [
        datetime(2025, 1, 1) + timedelta(microseconds=micros)
        for micros in (1999, -1999, 86_400_000_000)
    ]
    start = expr("TIMESTAMP_NTZ '2025-01-01'")
    assert evaluate(
        spark, lambda end: times.millis_between(start, end), end_times, TIME
    ) == [1, -1, 86_400_000]


def test_leading_date_requires_valid_zero_padded_date(spark):
    texts = [
        "2004-02-29 and more",
        "2003-02-29",
        "2004-2-9",
        " 2004-02-29",
        "0000-01-01",
        "",
        None,
    ]
    assert (
        evaluate(spark, times.leading_date, texts) == [date(2004, 2, 29)] + [None] * 6
    )
