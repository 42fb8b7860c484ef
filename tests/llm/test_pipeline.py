import pyarrow.parquet as pq
from pyspark import TaskContext

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support.plan_shapes import refusing_scale_hazards
from tests.support.tables import assert_same_rows, collect_tuples

COLUMNS = ("doc_id", "text", "lang", "source")


def test_each_stage_processes_previous_stage_output(spark, large_dir, tmp_path):
    labels = dict(read_table_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = [
        row
        for row in read_table_rows(large_dir, "documents", *COLUMNS)
        if row[0] in labels
    ]
    text = random_text("planted", 300)
    rows += [
        (-3, text, "en", "src0"),
        (-2, text.upper(), "en", "src0"),
        (-1, f"{text} more", "en", "src0"),
    ]
    rows += [
        (None if doc_id is None else -1000 - doc_id, edge_case_text, None, None)
        for doc_id, edge_case_text in edge_case_documents()
    ]
    docs = create_documents_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )

    columns, ids_by_stage = docs.columns, {}
    with refusing_scale_hazards():
        for name, run_stage in corpus_pipeline.STAGES:
            assert docs.columns == columns
            run_stage(spark, docs, large_dir).write.parquet(str(tmp_path / name))
            docs = spark.read.parquet(str(tmp_path / name))
            ids_by_stage[name] = [row.doc_id for row in docs.select("doc_id").collect()]

    for label, min_pass_rate, max_pass_rate in ((1, 0, 0.2), (0, 0.98, 1)):
        passed = [
            doc_id in ids_by_stage["toxicity"]
            for doc_id, toxic in labels.items()
            if toxic == label
        ]
        assert min_pass_rate <= sum(passed) / len(passed) <= max_pass_rate
    remaining_duplicate_ids = [
        sorted({-3, -2, -1} & set(ids_by_stage[name]))
        for name in ("toxicity", "exact_dedup", "near_dedup")
    ]
    assert remaining_duplicate_ids == [[-3, -2, -1], [-2, -1], [-2]]
    # Null and empty texts deduplicate to the null row, which mixing then drops because it has no words.
    assert [sorted({-1000, -1001} & set(ids)) for ids in ids_by_stage.values()] == [
        [-1001, -1000],
        [-1000],
        [-1000],
        [],
        [],
    ]
    assert (
        corpus_pipeline.encode(
            spark, create_documents_df(spark, [(1, None)]), large_dir
        )
        .first()
        .n_tokens
        == 2
    )
    assert (
        set(ids_by_stage["mixing"])
        < set(ids_by_stage["near_dedup"])
        < set(ids_by_stage["exact_dedup"])
        < set(ids_by_stage["toxicity"])
    )
    assert sorted(ids_by_stage["sentencepiece"], key=str) == sorted(
        ids_by_stage["mixing"], key=str
    )


def test_task_retries_after_emitting_rows_do_not_change_results(spark, generated_dir):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    docs = spark.read.parquet(f"{generated_dir}/documents.parquet")
    flaky_docs = docs.mapInArrow(fail_once, docs.schema)
    for _, run_stage in corpus_pipeline.STAGES:
        assert_same_rows(
            run_stage(spark, flaky_docs, generated_dir),
            collect_tuples(run_stage(spark, docs, generated_dir)),
        )


def test_handles_empty_input(spark, generated_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{generated_dir}/{name}").slice(0, 0), tmp_path / name
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert result.count() == 0
