"""Tests for exact deduplication with the digest index across batches, reruns and sessions."""

from lockstep.llm.exact import DigestIndex, text_digest
from tests.builders import row_multiset
from tests.llm.corpus import make_documents, no_documents, make_edge_case_documents


def admit_and_collect(index, docs_df, batch_id):
    return sorted(
        row_multiset(
            index.admit(docs_df, batch_id).select("doc_id", "keep_id", "copies", "kept")
        ).elements()
    )


def test_later_batch_adds_only_new_texts_and_rerun_is_idempotent(spark, folder):
    first_batch_df = make_documents(
        spark, {1: "Same É", 2: "sAME É", 3: "same é", 4: "same  É"}
    )
    assert admit_and_collect(
        DigestIndex(spark, folder, buckets=4), first_batch_df, "monday"
    ) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]
    for index_table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"drop table {index_table.name}")
    reopened_index = DigestIndex(spark, folder)
    second_batch_df = make_documents(spark, {9: "SAME É", 10: "new"})
    for _ in range(2):
        assert admit_and_collect(reopened_index, second_batch_df, "tuesday") == [
            (9, 2, 1, False),
            (10, 10, 1, True),
        ]
    assert (reopened_index.buckets, reopened_index.entries.count()) == (4, 4)


def test_index_is_not_shuffled_in_join_and_can_be_rebucketed(spark, folder):
    docs_df = make_documents(spark, [str(i) for i in range(40)])
    index = DigestIndex(spark, f"{folder}/small", buckets=2)
    index.admit(docs_df, "all")
    rebucketed_index = index.copy_to(f"{folder}/large", buckets=4)
    assert row_multiset(rebucketed_index.entries) == row_multiset(index.entries)
    assert len(rebucketed_index.entries.inputFiles()) == 4
    digests = [
        bytes(row.digest)
        for row in spark.read.parquet(
            rebucketed_index.entries.inputFiles()[0]
        ).collect()
    ]
    assert digests == sorted(digests)
    plan = (
        rebucketed_index.unseen(docs_df.select(text_digest()))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_deduplicates_edge_case_rows_and_preserves_columns(spark, folder, at_scale):
    index = DigestIndex(spark, folder)
    docs_df = make_edge_case_documents(spark)
    assert index.deduplicate(no_documents(spark), "nothing").count() == 0
    deduplicated_df = index.deduplicate(docs_df, "odd")
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df.select("doc_id")) == {
        (2,): 1,
        (3,): 1,
        (None,): 1,
        (4,): 1,
        (5,): 2,
        (-6,): 1,
        (2**62,): 1,
    }
