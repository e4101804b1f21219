"""Shared storage for intermediate tables, and SparkSession utilities.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. They survive executor
loss, downstream steps benefit from column pruning, and Spark chooses join strategies from their
actual size instead of an estimate.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_BLOCK_KEY = "spark.lockstep.rowsPerBlock"
OUTPUT_DIR_KEY = "spark.lockstep.outputDir"

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)
_rename_lock = Lock()


class Folder:
    """A directory on any Hadoop-compatible file system, used for a job's small files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        # Use an absolute path, because versions in one directory may reference files in another.
        self.path = self._fs.makeQualified(location).toString()

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names of the directory or ``subdir``, or an empty list if it does not exist."""
        location = self._locate(subdir)
        if not self._fs.exists(location):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(location)
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        target_path = self._locate(name)
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        try:
            return (
                self._link(temp_path, target_path)
                if self.path.startswith("file:")
                else self._rename(temp_path, target_path)
            )
        finally:
            self._fs.delete(temp_path, False)

    def _link(self, temp_path, target_path) -> bool:
        """Commit a file with a hard link, which fails if the target exists, whereas a local rename overwrites it."""
        try:
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
        except FileExistsError:
            return False
        except OSError:
            # Some mounts do not support hard links.
            return self._rename(temp_path, target_path)
        return True

    def _rename(self, temp_path, target_path) -> bool:
        """Rename a file unless the target exists, holding a per-process lock because some stores overwrite it."""
        with _rename_lock:
            return not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            )


class OwnedFolder(Folder):
    """A uniquely named directory created by this process. The library never deletes any other directory."""

    def remove(self) -> None:
        self._fs.delete(self._locate(), True)


class _ScratchFolder(OwnedFolder):
    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{shared_root(spark)}/lockstep/scratch-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._locate())

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._locate())


def shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="lockstep-")).as_uri()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a job's persistent output.

    The path is under ``spark.lockstep.outputDir``, or under the shared root if that is not set.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or f"{shared_root(spark)}/lockstep"
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def application_scratch(spark: SparkSession) -> str:
    """Return the session's scratch directory, which is deleted when the application exits."""
    folder = _ScratchFolder(spark)
    folder.remove_on_exit()
    return folder.path


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path, valid until the enclosing ``scratch_scope`` or the application exits."""
    return f"{_scratch_dir.get() or application_scratch(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged in this context on exit, so that streaming jobs do not run out of disk space."""
    folder = _ScratchFolder(spark)
    token = _scratch_dir.set(folder.path)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        folder.remove()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to scratch storage and truncate its lineage."""
    return write_table(df, scratch_path(df.sparkSession))


def stage_with_metrics(df: DataFrame, *agg_exprs: str) -> tuple:
    """Stage ``df`` and return it, followed by the values of the SQL aggregates observed during the write."""
    observation = Observation()
    metrics = {
        f"_{index}": F.expr(agg_expr) for index, agg_expr in enumerate(agg_exprs)
    }
    staged_df = stage(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, *map(observation.get.get, metrics)


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a wide transformation."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def rows_per_block(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task may sort or collect. Operators split larger inputs."""
    return int(spark.conf.get(ROWS_PER_BLOCK_KEY, "50000"))


def input_bytes(df: DataFrame) -> int:
    """Return the total input size of ``df`` in bytes from plan statistics, without triggering a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within Spark's broadcast join threshold."""
    return (
        input_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_for_parallelism(df: DataFrame, unique_col: str) -> DataFrame:
    """Repartition an input with few files or one broker partition so expensive per-row work uses every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if len(df._jdf.inputFiles()) >= num_cores
        else df.repartition(num_cores, unique_col)
    )


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a local relation from a few control records. It is embedded in the plan and needs no Python workers."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        pa.table({name: [row[name] for row in rows] for name in columns}), schema
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
