import hashlib
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from boardpress.llm import plans
from boardpress.llm.exact_dedup import DigestIndex
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    random_text,
    read_table_rows,
)
from tests.support.plan_shapes import get_physical_plan
from tests.support.tables import assert_same_rows, collect_tuples


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_matches_reference_sql(spark, generated_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{generated_dir}/documents.parquet'"
        )
        expected = connection.sql(plans.EXACT_DUPLICATES_SQL).fetchall()
    result = plans.exact_duplicates(spark, generated_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert_same_rows(result, expected)


def test_query_matches_brute_force_and_drops_temp_tables(spark, generated_dir):
    groups = {}
    for doc_id, text in read_table_rows(generated_dir, "documents", "doc_id", "text"):
        groups.setdefault(hashlib.sha256(text.encode().lower()).hexdigest(), []).append(
            doc_id
        )
    expected = [
        (id_, max(ids), len(ids), id_ == max(ids), digest)
        for digest, ids in groups.items()
        for id_ in ids
    ]
    tables_before = spark.catalog.listTables()
    assert_same_rows(plans.exact_duplicates(spark, generated_dir), expected)
    assert len(groups) < len(expected) and spark.catalog.listTables() == tables_before


def test_compaction_writes_one_file_per_bucket_and_preserves_results(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "grown"), n_buckets=2)
    for batch_id in range(2):
        index.add(
            create_documents_df(
                spark,
                [(20 * batch_id + i, f"text {10 * batch_id + i}") for i in range(20)],
            )
        )
    compacted = index.compacted_into(str(tmp_path / "compacted"), n_buckets=3)
    assert [
        len(digest_index.entries().inputFiles()) for digest_index in (index, compacted)
    ] == [4, 3]
    assert_same_rows(compacted.entries(), collect_tuples(index.entries()))
    result = compacted.add(create_documents_df(spark, [(98, "TEXT 15"), (99, "new")]))
    assert_same_rows(result.select("doc_id", "keep_id"), [(98, 15), (99, 99)])
    with pytest.raises(ValueError, match="in use"):
        index.compacted_into(str(tmp_path / "compacted"))


def test_ignores_only_ascii_case_and_handles_edge_cases(spark, tmp_path):
    long_text = random_text(1, 100_000)
    rows = [
        (1, "Éa B"),
        (2, "ÉA b"),
        (3, "éa b"),
        (4, None),
        (5, ""),
        (None, ""),
        (None, "x"),
        (6, "y"),
        (6, "y"),
    ]
    rows += [(7, long_text), (8, long_text + "!")]
    expected = [
        (1, 2, 2, False, sha256_hex("Éa b")),
        (2, 2, 2, True, sha256_hex("Éa b")),
        (3, 3, 1, True, sha256_hex("éa b")),
        (4, 5, 3, False, sha256_hex("")),
        (5, 5, 3, True, sha256_hex("")),
        (None, 5, 3, False, sha256_hex("")),
        (None, None, 1, True, sha256_hex("x")),
        *[(6, 6, 2, True, sha256_hex("y"))] * 2,
        (7, 7, 1, True, sha256_hex(long_text)),
        (8, 8, 1, True, sha256_hex(long_text + "!")),
    ]
    assert_same_rows(
        DigestIndex(spark, str(tmp_path)).add(create_documents_df(spark, rows)),
        expected,
    )


def test_reopened_index_deduplicates_across_batches_and_is_idempotent(spark, tmp_path):
    folder = str(tmp_path / "it's here")
    DigestIndex(spark, folder, n_buckets=3).add(
        create_documents_df(spark, [(1, "old"), (2, "other")])
    )
    index = DigestIndex(spark, folder)
    batch_df = create_documents_df(
        spark,
        [
            (3, "OLD"),
            (4, "new"),
            (5, "new"),
            (5, "new"),
            (6, "TIE"),
            (6, "tie"),
            (6, "same id"),
        ],
    )
    for _ in range(2):
        deduplicated = index.deduplicate(batch_df)
        assert deduplicated.columns == batch_df.columns
        assert_same_rows(
            deduplicated.withColumn("text", F.lower("text")),
            [
                (5, "new", *CONFLICTING_COLUMNS),
                (6, "tie", *CONFLICTING_COLUMNS),
                (6, "same id", *CONFLICTING_COLUMNS),
            ],
        )
    assert index.n_buckets == 3
    assert sorted(row.keep_id for row in index.entries().collect()) == [1, 2, 5, 6, 6]


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), n_buckets=4)
    index.add(create_documents_df(spark, [(1, "a")]))
    plan = get_physical_plan(
        index.unseen(spark.range(9).select(F.unhex(F.hex("id")).alias("digest")))
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_handles_empty_batch(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path)).add(create_documents_df(spark, [])).count()
        == 0
    )
