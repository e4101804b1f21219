"""Tests that co-bucketed tables are compared without a shuffle and match an unbucketed comparison."""

import re

import pytest

from lockstep.errors import DestinationNotEmpty, KeyViolation, NotReady, SchemaMismatch
from lockstep.model import MAX_KEY, MIN_KEY
from lockstep.operators.compare import align
from lockstep.sources.aligned import BUCKET_ORDERING_CONF, AlignedTable, compare_all
from lockstep.workspace import settings
from tests.builders import make_accounts, row_multiset
from tests.metrics import get_executed_plan

SOURCE_ROWS = {MIN_KEY: "a", MAX_KEY: None, **{key: "same" for key in range(50)}}
REPLICA_ROWS = {
    MIN_KEY: "A",
    MAX_KEY: None,
    -7: "stray",
    **{key: "same" for key in range(2, 50)},
}


def test_full_outer_join_avoids_shuffle_and_matches_unbucketed_result(spark, tmp_path):
    tables = {
        "source": make_accounts(spark, SOURCE_ROWS),
        "copy": make_accounts(spark, REPLICA_ROWS),
    }
    for name, df in tables.items():
        AlignedTable.store(df, "id", str(tmp_path / name), buckets=4)
    files_before = set(tmp_path.rglob("*"))
    catalog_before = spark.catalog.listTables()
    source, replica = (
        AlignedTable.open(spark, str(tmp_path / name)) for name in tables
    )
    with settings(spark, BUCKET_ORDERING_CONF):
        aligned_df = source.align(replica).select("key", "kind", "changed_columns")
        assert "SortMergeJoin" in get_executed_plan(aligned_df) and not re.search(
            r"Exchange|\bSort\b", get_executed_plan(aligned_df)
        )
        assert row_multiset(aligned_df) == row_multiset(
            align(*tables.values(), "id").select(*aligned_df.columns)
        )
    assert sorted(
        row_multiset(
            compare_all(spark, {"now": source}, {"drifted": replica, "itself": source})
        )
    ) == [
        ("drifted", "now", 49, 2, 1, 1, MIN_KEY),
        ("itself", "now", 52, 0, 0, 0, None),
    ]
    assert (set(tmp_path.rglob("*")), spark.catalog.listTables()) == (
        files_before,
        catalog_before,
    )


def test_store_each_supports_arbitrary_table_names(spark, folder):
    names = ["", "a/b=c", "A/B=C"]
    df = make_accounts(spark, {1: "x", 2: "y"}).selectExpr(
        f"explode(array{(*names,)}) as name", "*"
    )
    tables = AlignedTable.store_each(
        df.filter("id = 1 or name = ''"), "name", "id", folder, buckets=2
    )
    assert {name: table.rows.count() for name, table in tables.items()} == dict(
        zip(names, (2, 1, 1))
    )
    assert (
        AlignedTable.store_each(df.limit(0), "name", "id", f"{folder}/none", buckets=2)
        == {}
    )
    assert compare_all(spark, tables, {}).isEmpty()


def test_rejects_schema_mismatch_bucket_mismatch_and_duplicate_keys(spark, folder):
    df = make_accounts(spark, SOURCE_ROWS)
    source = AlignedTable.store(df, "id", f"{folder}/source", buckets=2)
    for name, replica_df, buckets in [
        ("narrow", df.drop("owner"), 2),
        ("finer", df, 4),
    ]:
        with pytest.raises(SchemaMismatch):
            source.align(
                AlignedTable.store(replica_df, "id", f"{folder}/{name}", buckets)
            )
    with pytest.raises(DestinationNotEmpty):
        AlignedTable.store(df, "id", f"{folder}/source", buckets=2)
    with pytest.raises(KeyViolation):
        AlignedTable.store(df.union(df), "id", f"{folder}/twice", buckets=2)
    with pytest.raises(NotReady):
        AlignedTable.open(spark, f"{folder}/twice")
