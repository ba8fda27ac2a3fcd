from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from ballotry.llm.mixing import (
    Curriculum,
    cycled_schedules,
    mix_sources,
    named_schedules,
)
from ballotry.llm.plans import curriculum_mix
from ballotry.session import session_options
from tests.llm.corpus import make_df, read_rows, split_words

SCHEMA = "doc_id long, text string, source string"


def allocate_budget(sizes, weights, budget, max_epochs):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        scale = remaining_budget / sum(weights[source] for source in pending_sources)
        capped_sources = [
            source
            for source in pending_sources
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weights[source] for source in pending_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        remaining_budget -= sum(targets[source] for source in capped_sources)
    return targets


def test_curriculum_mix_meets_targets_within_half_a_document(spark, sample_dir):
    documents = read_rows(sample_dir, "documents", "doc_id", "text", "source")
    sizes = Counter()
    for _, text, source in documents:
        sizes[source] += len(split_words(text))
    targets = allocate_budget(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    rows_by_id = {
        row.doc_id: row for row in curriculum_mix(spark, sample_dir).collect()
    }
    rows_by_source = defaultdict(list)
    for doc_id, text, source in documents:
        row = rows_by_id[doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert row.target == pytest.approx(targets[source]) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[source].append(row)
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
    sampled_rows = [row for row in rows_by_id.values() if row.taken]
    steps = {row.first_step for row in sampled_rows}
    assert len(steps) == len(sampled_rows) and steps <= set(
        range(sum(row.taken // row.size for row in sampled_rows))
    )


def test_order_follows_schedules_regardless_of_partitioning(spark):
    rows = [
        (n, "w " * (1 + n % 7), ("early", "late", "ends")[n % 3]) for n in range(1500)
    ]
    knots = (0, 0.25, 0.5, 1)
    weights = {"early": (4, 3, 2, 0), "late": (0, 0, 1, 5), "ends": (3, 0, 0, 2)}
    curriculum = Curriculum(
        named_schedules(weights, (0, 0, 0, 0)), knots, budget=1.2, max_epochs=3
    )
    draws = mix_sources(make_df(spark, rows, SCHEMA), curriculum).draws.collect()

    progress_grid = np.linspace(0, 1, 20_001)
    cumulative_weights = {
        source: np.cumsum(np.interp(progress_grid, knots, schedule))
        for source, schedule in weights.items()
    }
    scale = (
        1.2
        * sum(len(split_words(text)) for _, text, _ in rows)
        / sum(curve[-1] for curve in cumulative_weights.values())
    )
    sampled_words = Counter()
    for draw in draws:
        sampled_words[draw.document.source] += draw.size
        assert sum(sampled_words.values()) == pytest.approx(draw.position, abs=11)
        for source, curve in cumulative_weights.items():
            assert sampled_words[source] == pytest.approx(
                scale * np.interp(draw.progress, progress_grid, curve), abs=4
            )
    assert draws[0].document["size"] == "extra"
    with session_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_draws = mix_sources(
            make_df(spark, rows[::-1], SCHEMA, 5), curriculum
        ).draws.collect()
    assert [draw[:3] for draw in repartitioned_draws] == [draw[:3] for draw in draws]


def test_handles_edge_case_rows_when_budget_exceeds_available_data(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c", "é"),
        (2, None, "Z"),
        (3, "", "a"),
    ]
    rows.append((4, "w " * 100_000, "a"))
    mix = mix_sources(
        make_df(spark, rows, SCHEMA),
        Curriculum(cycled_schedules((1, 2)), budget=9, max_epochs=2),
    )
    assert {row.source: row.target for row in mix.targets.collect()} == {
        None: 8,
        "é": 2,
        "Z": 0,
        "a": 200_000,
    }
    assert Counter(row[0] for row in mix.draws.select("document.doc_id").collect()) == {
        1: 4,
        None: 2,
        4: 2,
    }


def test_hot_key_sampling_is_unbiased_and_deterministic(strained):
    rows = [(None, f"null {n}", "web") for n in range(200)] + [
        (7, "equal row", "web")
    ] * 200
    rows += [(100 + n, f"own {n}", "web") for n in range(200)]

    def sample_texts(docs_df):
        draws_df = mix_sources(
            docs_df, Curriculum(cycled_schedules((1, 1)), budget=0.3)
        ).draws
        return [row.text for row in draws_df.select("document.text").collect()]

    texts = sample_texts(make_df(strained, rows, SCHEMA))
    prefix_counts = Counter(text.split()[0] for text in texts[:90])
    assert len(texts) == 180 and all(
        15 < prefix_counts[prefix] < 45 for prefix in ("null", "equal", "own")
    )
    assert sample_texts(make_df(strained, rows[::-1], SCHEMA, 5)) == texts


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    sources_df = make_df(
        spark, [("é",), (None,), ("a",), ("Z",), ("😀",), ("￿",)], "source string"
    )
    schedules_df = cycled_schedules((0,), (1,), (2,), (3,))(sources_df).select(
        "source", col("weights")[0]
    )
    assert dict(schedules_df.collect()) == {
        "Z": 0,
        "a": 1,
        "é": 2,
        "￿": 3,
        "😀": 0,
        None: 1,
    }


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(
            make_df(spark, [], SCHEMA), Curriculum(cycled_schedules((1, 1)))
        ).draws.collect()
        == []
    )


def test_knots_must_span_full_training_range():
    with pytest.raises(ValueError):
        Curriculum(cycled_schedules((1, 1)), knots=(0, 0.5))
