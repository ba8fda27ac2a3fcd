import random

import pytest
from pyspark.sql.functions import col, lit

from ballotry.llm.quality import score_quality, url_host, url_path
from tests.llm.corpus import make_df, make_edge_case_documents, prose, read_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scores_df = score_quality(
        docs_df, labels_df.where("doc_id % 3 > 0"), col("source"), col("lang")
    )
    predictions = dict(scores_df.select("doc_id", "keep").collect())
    held_out = [
        row
        for row in read_rows(sample_dir, "labels", "doc_id", "quality")
        if row[0] % 3 == 0
    ]
    assert len(predictions) == docs_df.count()
    assert sum(
        predictions[doc_id] == bool(quality) for doc_id, quality in held_out
    ) >= 0.98 * len(held_out)


def test_site_rates_resolve_ambiguous_text_and_sparse_sites_shrink_to_prior(spark):
    rng, rows, labels = random.Random(1), [], []
    ambiguous_text = "Call 12345 or 67890 for the LIST of 2024"

    def add_document(url, text, label=None):
        rows.append((len(rows), text, url))
        labels.append((len(labels), label))
        return len(rows) - 1

    # Fraction of high-quality documents per synthetic site. Low-quality documents are deliberately corrupted.
    quality_rates = {
        "good.test/a": 0.95,
        "bad.test/a": 0.05,
        "mixed.test/docs": 0.95,
        "mixed.test/ads": 0.05,
    }
    for site, rate in quality_rates.items():
        for _ in range(80):
            is_good, text = rng.random() < rate, prose(rng.random(), 60)
            add_document(
                f"https://www.{site}/x",
                text if is_good else text.replace(" ", "### "),
                int(is_good),
            )
    for n in range(40):
        add_document("https://even.test/a/x", ambiguous_text, n % 2)
    add_document("https://sparse.test/a/x", prose(0, 60).replace(" ", "### "))
    sites = [*quality_rates, "good.test/new", "sparse.test/a", "new.test/a"]
    probe_ids = {
        site: add_document(f"https://{site}/y", ambiguous_text) for site in sites
    }

    docs_df = make_df(spark, rows, "doc_id long, text string, url string")
    scores_df = score_quality(
        docs_df, make_df(spark, labels, LABEL_SCHEMA), url_host(), url_path()
    )
    scores_by_id = {row.doc_id: row for row in scores_df.collect()}
    scores_by_site = {site: scores_by_id[doc_id] for site, doc_id in probe_ids.items()}
    assert [scores_by_site[site].keep for site in quality_rates] == [
        True,
        False,
        True,
        False,
    ]
    assert (
        scores_by_site["bad.test/a"].path_rate
        < scores_by_site["sparse.test/a"].path_rate
        < scores_by_site["new.test/a"].path_rate
    )
    assert (
        scores_by_site["new.test/a"].path_rate == pytest.approx(0.5, abs=0.06)
        and scores_by_site["good.test/new"].path_rate > 0.85
    )


@pytest.mark.parametrize(
    "labels", [[], [(9003, 1), (9003, None), (None, 0), (77, 0)]], ids=["none", "odd"]
)
def test_rejects_only_blank_text_with_fewer_than_two_classes(spark, labels):
    rows = make_edge_case_documents()
    scores = score_quality(
        make_df(spark, rows), make_df(spark, labels, LABEL_SCHEMA), lit(None), lit(None)
    ).collect()
    assert len(scores) == len(rows)
    assert {(row.doc_id, row.quality) for row in scores if not row.keep} == {
        (9000, 0),
        (9001, 0),
        (9002, 0),
    }


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            make_df(spark, []), make_df(spark, [], LABEL_SCHEMA), lit("h"), lit("p")
        ).collect()
        == []
    )
