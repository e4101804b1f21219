"""Tables bucketed by key, so that any two with the same layout can be compared without a shuffle.

Each table is a Parquet folder, bucketed and sorted by its key. A key maps to the same bucket number in
both tables, so one task can merge-join each pair of bucket files as it reads them. Writing a table costs
one shuffle, the same as a single comparison would, and every later comparison needs only a scan.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.errors import DestinationNotEmpty, NotReady, SchemaMismatch
from lockstep.operators import compare
from lockstep.operators.keys import require_primary_key
from lockstep.sources.ranged import ranges_for
from lockstep.workspace import Folder, run_concurrently, empty, settings, stage

MAX_TABLES = 1_024
MAX_BUCKETS = 65_536

# Lets Spark use the sort order of single-file buckets, so the sort-merge join skips sorting both sides.
BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}

_LAYOUT_FILE = "_layout.json"
_TABLE_NO = "aligned_table_no"
_COMPARISON_SCHEMA = """copy string, source string, equal_count bigint, missing_count bigint, extra_count bigint,
    changed_count bigint, first_id bigint"""


def choose_num_buckets(*dfs: DataFrame) -> int:
    """Return a power-of-two bucket count for all of ``dfs`` that keeps buckets small and uses every core."""
    min_buckets = max(
        dfs[0].sparkSession.sparkContext.defaultParallelism, *map(ranges_for, dfs)
    )
    return min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)


@dataclass(frozen=True)
class AlignedTable:
    """A stored table whose ``rows`` Spark recognizes as bucketed and sorted by ``key`` into ``buckets`` buckets."""

    rows: DataFrame
    key: str
    buckets: int

    @classmethod
    def store(cls, df: DataFrame, key: str, path: str, buckets: int) -> AlignedTable:
        """Write ``df`` to an empty folder as a bucketed table. Raises on null or duplicate keys."""
        _write_buckets(df, key, path, buckets)
        return _finalize_table(df, key, path, buckets)

    @classmethod
    def store_each(
        cls, df: DataFrame, name_col: str, key: str, path: str, buckets: int
    ) -> dict[str, AlignedTable]:
        """Write one table per distinct non-null value of ``name_col``, in a single write pass over ``df``."""
        non_null_df = df.filter(F.col(name_col).isNotNull())
        names = sorted(
            name
            for (name,) in non_null_df.select(name_col).distinct().take(MAX_TABLES + 1)
        )
        if len(names) > MAX_TABLES:
            raise ValueError(
                f"{name_col} names more than {MAX_TABLES} tables; store them in several calls"
            )
        if not names:
            return {}
        indexed_df = non_null_df.withColumn(
            _TABLE_NO, F.array_position(F.lit(names), F.col(name_col)) - 1
        ).drop(name_col)
        _write_buckets(indexed_df, key, path, buckets, _TABLE_NO)
        table_paths = (f"{path}/{_TABLE_NO}={index}" for index in range(len(names)))
        tables = run_concurrently(
            df.sparkSession,
            lambda table_path: _finalize_table(
                df.drop(name_col), key, table_path, buckets
            ),
            table_paths,
        )
        return dict(zip(names, tables))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> AlignedTable:
        folder = Folder(spark, path)
        if not folder.has(_LAYOUT_FILE):
            raise NotReady(f"{path} holds no aligned table")
        return _load_bucketed_table(
            folder, **json.loads(folder.read_text(_LAYOUT_FILE))
        )

    def align(self, replica: AlignedTable) -> DataFrame:
        """Run ``compare.align`` against ``replica`` without a shuffle. Raises if the schemas or layouts differ."""
        if (self.key, self.buckets) != (replica.key, replica.buckets):
            raise SchemaMismatch(
                f"{self.buckets} buckets of {self.key} are not {replica.buckets} of {replica.key}"
            )
        return compare.align(self.rows, replica.rows.hint("merge"), self.key)


def compare_all(
    spark: SparkSession,
    sources: Mapping[str, AlignedTable],
    replicas: Mapping[str, AlignedTable],
) -> DataFrame:
    """Return one row of ``compare.count_diff_kinds`` for each replica and source pair, labeled with their names."""
    diff_count_dfs = (
        compare.count_diff_kinds(source.align(replica)).select(
            F.lit(replica_name), F.lit(source_name), "*"
        )
        for replica_name, replica in replicas.items()
        for source_name, source in sources.items()
    )
    with settings(spark, BUCKET_ORDERING_CONF):
        return stage(
            reduce(DataFrame.union, diff_count_dfs, empty(spark, _COMPARISON_SCHEMA))
        )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary catalog table name and drop the table on exit.

    Spark reads and writes bucketed tables only through its catalog. Dropping an external table keeps its files.
    """
    name = f"aligned_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"drop table if exists {name}")


def _write_buckets(
    df: DataFrame, key: str, path: str, buckets: int, *partition_cols: str
) -> None:
    folder = Folder(df.sparkSession, path)
    if folder.names():
        raise DestinationNotEmpty(f"{path} is not empty")
    # Repartition to one task per bucket so that each table gets one file per bucket.
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    with _temp_catalog_table(df.sparkSession) as name:
        writer.saveAsTable(
            name,
            format="parquet",
            partitionBy=list(partition_cols) or None,
            path=folder.path,
        )


def _finalize_table(
    template_df: DataFrame, key: str, path: str, buckets: int
) -> AlignedTable:
    """Validate the written keys in place, then create the layout file that marks the folder as an aligned table."""
    folder = Folder(template_df.sparkSession, path)
    layout = {"columns": template_df.dtypes, "key": key, "buckets": buckets}
    table = _load_bucketed_table(folder, **layout)
    require_primary_key(table.rows, key)
    folder.create(_LAYOUT_FILE, json.dumps(layout))
    return table


def _load_bucketed_table(
    folder: Folder, columns: list[tuple[str, str]], key: str, buckets: int
) -> AlignedTable:
    location = folder.path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(folder.spark) as name:
        folder.spark.sql(
            f"create table {name} ({', '.join(f'`{column}` {dtype}' for column, dtype in columns)}) using parquet "
            f"clustered by (`{key}`) sorted by (`{key}`) into {int(buckets)} buckets location '{location}'"
        )
        return AlignedTable(folder.spark.table(name), key, buckets)
