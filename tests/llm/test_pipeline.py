import pyarrow.parquet as pq

import corpus_pipeline
from ballotry.llm.decontamination import find_contamination
from ballotry.llm.simhash import cluster_by_simhash
from ballotry.session import session_options
from ballotry.storage.scratch import materialize
from tests.llm.corpus import make_df, make_edge_case_documents, read_rows

SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    token_index = (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path)).orderBy("start").collect()
    )
    stage_dfs = {
        name: spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    filtered_ids, deduped_ids, clean_ids, mixed_ids = (
        pq.read_table(tmp_path / name)["doc_id"].to_pylist() for name in stage_dfs
    )
    schema = spark.read.parquet(f"{sample_dir}/documents.parquet").schema
    assert all(df.schema == schema for df in stage_dfs.values())

    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in filtered_ids) == bool(quality) for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    component_ids = {
        row.component_id for row in cluster_by_simhash(stage_dfs["quality"]).collect()
    }
    assert sorted(deduped_ids) == sorted(component_ids) and len(deduped_ids) < len(
        filtered_ids
    )
    contamination_df = find_contamination(
        stage_dfs["near_duplicates"],
        spark.read.parquet(f"{sample_dir}/benchmark.parquet"),
    )
    assert sorted(clean_ids) == sorted(
        row.doc_id for row in contamination_df.where("n_hit = 0").collect()
    )
    assert len(clean_ids) < len(deduped_ids)
    assert set(mixed_ids) <= set(clean_ids) and len(mixed_ids) > len(clean_ids)
    assert [row.doc_id for row in token_index] == mixed_ids
    assert (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path)).orderBy("start").collect()
        == token_index
    )


def run_stages(spark, sample_dir, rows):
    docs_df = make_df(spark, rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_dir), "stage")
        yield sorted(
            (row.doc_id for row in docs_df.select("doc_id").collect()), key=str
        )


def test_all_stages_handle_edge_case_rows(spark, sample_dir):
    filtered_ids, deduped_ids, clean_ids, mixed_ids, written_ids = run_stages(
        spark, sample_dir, [(*row, None, None) for row in make_edge_case_documents()]
    )
    assert filtered_ids == [9003, 9004, 9005, 9006, 9050, 9050, 9050, None]
    # The two texts with ID 9050 have a SimHash Hamming distance of 3, so they form one cluster.
    assert deduped_ids == clean_ids == [9003, 9004, 9005, 9006, 9050]
    assert set(mixed_ids) == set(clean_ids) and written_ids == mixed_ids


def test_all_stages_handle_empty_input(spark, sample_dir):
    assert list(run_stages(spark, sample_dir, [])) == [[]] * 5


def test_preserves_training_order_when_partitions_span_multiple_files(
    spark, sample_dir
):
    descending_df = make_df(spark, [(n, f"text {n}") for n in range(60)]).orderBy(
        "doc_id", ascending=False
    )
    with session_options(spark, {"spark.sql.files.maxRecordsPerFile": "7"}):
        token_index_df = corpus_pipeline.write_tokens(
            spark, materialize(descending_df, "mixed"), sample_dir
        )
        assert [
            row.doc_id for row in token_index_df.orderBy("start").collect()
        ] == list(range(59, -1, -1))
