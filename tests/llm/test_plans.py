"""Run every plan through the CLI on synthetic tables that are empty or contain nulls and duplicates."""

import pytest

from ballotry.llm.__main__ import PLANS, main
from tests.llm.corpus import make_df

TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long",
        (1, "a " * 40, "en", "s", 80),
    ),
    "embeddings": (
        "vec_id long, embedding array<float>, label int",
        (1, [1.0, 2.0], 0),
    ),
    "pages": (
        "page_id long, url string, html string",
        (1, "http://a.test", "x" * 2000),
    ),
    "benchmark": ("item_id long, text string", (1, "a b")),
    "labels": ("doc_id long, quality int, toxic int", (1, 1, 0)),
}


@pytest.fixture(scope="module", params=[0, 5], ids=["empty", "odd"])
def tables(request, spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, row) in TABLES.items():
        nulls = [None] * (len(row) - 1)
        rows = [row, row, (2, *nulls), (None, *row[1:]), (None, *nulls)]
        make_df(spark, rows[: request.param], schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir), request.param


@pytest.mark.parametrize("plan", PLANS)
def test_plan_preserves_row_count(spark, tables, tmp_path, plan):
    corpus_dir, row_count = tables
    main([plan.__name__, "--data", corpus_dir, "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == row_count
