"""Tests for the generic operators against Python and native Spark reference implementations."""

import random
from functools import cache
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from ballotry.operators import ordered, similarity
from ballotry.operators.components import connected_components
from ballotry.operators.grains import aggregate_at_grains
from ballotry.operators.lookup import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    dimension_join,
    lookup_join,
)
from ballotry.operators.numbering import number_rows
from ballotry.operators.similarity import find_similar_pairs
from ballotry.schemas import LONG, TEXT, build_schema
from ballotry.session import HOT_GROUP_ROWS, create_local_df, session_options
from tests.support import collect_column, collect_rows

# Run each shuffle partition as its own task so partition sizes can be measured.
NO_COALESCE_CONF = {
    HOT_GROUP_ROWS: "500",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def make_skewed_df(spark, num_rows=60_000):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id AS step"
    )


def max_partition_fraction(df, required_column):
    partition_sizes = [
        row.n
        for row in df.groupBy(spark_partition_id())
        .agg(count("*").alias("n"), F.max(required_column))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("hot_rows", ["1", "20", "1000000"])
def test_scans_match_window_functions_regardless_of_group_splits(spark, keys, hot_rows):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            "step": step,
            "value": rng.choice([None, None, rng.randrange(-50, 50)]),
        }
        for step in rng.sample(range(10_000), 500)
    ]
    df = create_local_df(spark, rows, build_schema(key=TEXT, step=LONG, value=LONG))
    value_col = col("value")
    with session_options(spark, {HOT_GROUP_ROWS: hot_rows}):
        groups = ordered.ordered_groups(df, keys, ["step"])
    scanned_groups = groups.scan(
        place=ordered.position(),
        total=ordered.running_sum(value_col),
        lowest=ordered.running_min(value_col),
        highest=ordered.running_max(value_col),
        before=ordered.lag_value(value_col),
        after=ordered.lead_value(value_col),
    )
    window = Window.partitionBy(*keys).orderBy("step")
    window_exprs = [
        row_number(),
        F.sum(value_col),
        F.min(value_col),
        F.max(value_col),
        lag(value_col),
        lead(value_col),
    ]
    assert collect_rows(scanned_groups.rows()) == collect_rows(
        df.select("*", *[expr.over(window) for expr in window_exprs])
    )

    filtered_df = (
        scanned_groups.where(value_col > 30)
        .scan(last_place=ordered.lag_value(col("place")))
        .rows()
    )
    expected_df = df.withColumn("place", row_number().over(window)).where(
        value_col > 30
    )
    assert collect_rows(filtered_df, "step", "last_place") == collect_rows(
        expected_df, "step", lag("place").over(window)
    )


def test_scan_distributes_hot_group_across_partitions(spark):
    with session_options(spark, NO_COALESCE_CONF):
        scanned_df = (
            ordered.ordered_groups(make_skewed_df(spark), ["key"], ["step"])
            .scan(place=ordered.position())
            .rows()
        )
        assert max_partition_fraction(scanned_df, "place") < 0.2


def test_lookup_join_matches_left_join(strained):
    keys = (
        ["hot"] * 30 + ["hot but unknown"] * 30 + [None] * 30 + ["rare", "unknown", ""]
    )
    facts_df = create_local_df(
        strained,
        [{"n": n % 3, "key": key} for n, key in enumerate(keys)],
        build_schema(n=LONG, key=TEXT),
    )
    lookup_rows = [
        {"key": key, "found": f"<{key}>"} for key in ("hot", "rare", "", "unused", None)
    ]
    lookup_df = create_local_df(
        strained, lookup_rows, build_schema(key=TEXT, found=TEXT)
    )
    assert collect_rows(lookup_join(facts_df, lookup_df, ["key"])) == collect_rows(
        facts_df.join(lookup_df, "key", "left")
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    with session_options(spark, NO_COALESCE_CONF):
        facts_df = make_skewed_df(spark)
        lookup_df = facts_df.groupBy("key").agg(F.max("step").alias("last"))
        assert (
            max_partition_fraction(facts_df.join(lookup_df, "key", "left"), "last")
            > 0.5
        )
        assert (
            max_partition_fraction(lookup_join(facts_df, lookup_df, ["key"]), "last")
            < 0.1
        )


@pytest.mark.parametrize("size", [MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1])
def test_dimension_join_broadcasts_up_to_threshold_and_avoids_skew_above_it(
    spark, size
):
    with session_options(spark, NO_COALESCE_CONF):
        dimension_df = spark.range(size).selectExpr("id AS key", "id AS found")
        assert (broadcast_if_small(dimension_df) is dimension_df) == (
            size > MAX_BROADCAST_ROWS
        )
        joined_df = dimension_join(make_skewed_df(spark), dimension_df, ["key"])
        assert (
            joined_df.where(f"found <=> if(key < {size}, key, NULL)").count()
            == joined_df.count()
            == 60_000
        )
        assert max_partition_fraction(joined_df, "found") < 0.1


@pytest.mark.parametrize(
    "condition", ["true", "id % 7 = 0 AND id NOT BETWEEN 100 AND 700", "false"]
)
def test_row_numbers_are_contiguous_with_empty_partitions(spark, condition):
    df = spark.range(1000, numPartitions=9).where(condition)
    numbered_df, row_count = number_rows(df, "number")
    assert collect_column(numbered_df, "number") == list(range(row_count))
    assert collect_column(numbered_df, "id") == collect_column(df, "id")


def test_grain_distinguishes_null_value_from_subtotal(spark):
    df = create_local_df(
        spark, [{"state": "a"}, {"state": None}], build_schema(state=TEXT)
    )
    counts_df = aggregate_at_grains(
        df, {"state": ["state"], "total": []}, count("*").alias("n")
    )
    assert collect_rows(counts_df) == [
        ("state", None, 1),
        ("state", "a", 1),
        ("total", None, 2),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(f"chain-{n:04}" for n in range(600)),
        *[("hub", f"spoke-{n}") for n in range(300)],
        *[(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(250)],
        ("", "x"),
        ("x", ""),
        ("loop", "loop"),
    ]
    expected = {}
    for a, b in edges:
        if a != b:
            merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
            expected.update(dict.fromkeys(merged, merged))

    with session_options(spark, {HOT_GROUP_ROWS: "100"}):
        components_df = connected_components(
            create_local_df(
                spark,
                [{"a": a, "b": b} for a, b in edges],
                build_schema(a=TEXT, b=TEXT),
            )
        )
    members = [
        row.nodes
        for row in components_df.groupBy("component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    ]
    assert sorted(map(sorted, members)) == sorted(map(sorted, set(expected.values())))


def test_connected_components_is_empty_without_edges(spark):
    assert (
        connected_components(
            create_local_df(spark, [], build_schema(a=TEXT, b=TEXT))
        ).count()
        == 0
    )


@cache
def within(a, b, edits):
    if a and b and a[0] == b[0]:
        return within(a[1:], b[1:], edits)
    suffix_pairs = [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    return a == b or (
        edits > 0 and any(within(x, y, edits - 1) for x, y in suffix_pairs)
    )


def add_typos(rng, text, alphabet):
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("small_block", [1, 100, 10_000])
def test_similar_pairs_match_brute_force_comparison(spark, small_block):
    rng, alphabet = random.Random(3), "abé\U0001f600"
    words = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 2, 5, 16, 31, 32, 33, 34, 35, 36, 90)
    ]
    records = [
        {
            "id": f"i{rng.randrange(300)}",
            "block": rng.choice("xxxxy"),
            "text": add_typos(rng, word, alphabet),
        }
        for word in words * 35
    ]
    expected = {}
    for a, b in combinations(sorted(records, key=lambda record: record["id"]), 2):
        if (
            a["id"] != b["id"]
            and a["block"] == b["block"]
            and within(a["text"], b["text"], 2)
        ):
            edit_distance = min(n for n in range(3) if within(a["text"], b["text"], n))
            expected[a["id"], b["id"]] = min(
                edit_distance, expected.get((a["id"], b["id"]), 2)
            )

    pairs_df = find_similar_pairs(
        create_local_df(spark, records, build_schema(id=TEXT, block=TEXT, text=TEXT)),
        small_block,
    )
    assert collect_rows(pairs_df) == sorted(
        (*ids, edit_distance) for ids, edit_distance in expected.items()
    )


def test_finds_all_pairs_for_high_frequency_text(spark):
    records_df = spark.range(700).selectExpr(
        "CAST(id AS STRING) AS id",
        "'x' AS block",
        "if(id < 400, 'ann', 'anne') AS text",
    )
    assert collect_rows(find_similar_pairs(records_df).groupBy("edits").count()) == [
        (0, 400 * 399 // 2 + 300 * 299 // 2),
        (1, 400 * 300),
    ]


def test_long_texts_with_shared_prefix_produce_few_comparisons(spark):
    text_expr = (
        "concat(repeat('resident of the ', 4), left(md5(string(id)), 16)) AS text"
    )
    signatures_df = similarity._class_signatures(
        spark.range(2000).selectExpr("id AS text_no", "'x' AS block", text_expr)
    )
    bucket_sizes_df = (
        signatures_df.toDF("signature", "text_no").groupBy("signature").count()
    )
    (num_comparisons,) = bucket_sizes_df.selectExpr(
        "sum(count * (count - 1) / 2)"
    ).first()
    assert num_comparisons < 0.01 * 2000 * 1999 / 2
