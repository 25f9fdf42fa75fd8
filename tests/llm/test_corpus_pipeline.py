"""End-to-end tests for the five-stage corpus pipeline. All documents are synthetic."""

import corpus_pipeline
from fleetgauge.session import materialize
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    labels,
    random_text,
)

FOOTER = random_text(1, 60)
ITEM = random_text(2, 25)


def write_dataset(spark, folder, docs_df, label_rows, items):
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels(spark, label_rows).write.parquet(f"{folder}/labels.parquet")
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    training_rows = [
        (100 + i, random_text(100 + i) + " grobnik" * (i % 3 == 0)) for i in range(90)
    ]
    toxic_ids = {i for i, text in training_rows if "grobnik" in text}
    injected_rows = [
        (30, f"{random_text(30)}\n{FOOTER}"),
        (31, f"{random_text(31)}\n{FOOTER}"),
        (32, random_text(32, 5000)),
        (33, random_text(32, 5000) + " more"),
        (34, f"{random_text(34)} {ITEM}"),
    ]
    docs_df = documents(
        spark, EDGE_CASE_ROWS + training_rows + injected_rows, clashing=True
    )
    label_rows = [(i, 1, int(i in toxic_ids)) for i, _ in training_rows]
    dataset_dir = write_dataset(spark, tmp_path, docs_df, label_rows, [(1, ITEM)])
    input_columns = docs_df.columns
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, set(), {2, 3, 33}, {34}]
    ):
        before_df, docs_df = docs_df, materialize(stage(spark, docs_df, dataset_dir))
        assert {
            i
            for (i,) in collect_rows(
                before_df[["doc_id"]].subtract(docs_df[["doc_id"]])
            )
        } == removed_ids
        assert docs_df.columns == input_columns
    assert_extra_columns_preserved(docs_df)
    assert_rows_equal(
        docs_df.filter("doc_id = 31").select("text", "n_chars"),
        [(random_text(31), len(random_text(31)))],
    )

    result_df = corpus_pipeline.run(spark, dataset_dir).select("doc_id", "round_trip")
    assert_rows_equal(result_df, collect_rows(docs_df.selectExpr("doc_id", "true")))


def test_token_offsets_span_full_text(spark, tmp_path):
    docs_df = documents(spark, [(1, None), (2, ""), (3, "naïve 🦜 日本語")])
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, str(tmp_path))
    assert_rows_equal(
        encoded_df.select("doc_id", "n_chars_spanned"), [(1, 0), (2, 0), (3, 11)]
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    dataset_dir = write_dataset(spark, tmp_path, documents(spark, []), [], [])
    assert corpus_pipeline.run(spark, dataset_dir).collect() == []
