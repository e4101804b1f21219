"""Column expressions and DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.workspace import scratch_path, settings

SHINGLE_WORDS = 5

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_GROUP_BYTES = 16 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Like ``text_or_empty``, but also replace invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    lowered = reduce(
        lambda acc, c: F.replace(acc, F.lit(c), F.lit(c.lower())),
        string.ascii_uppercase,
        text,
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        lowered
    )


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    normalized = reduce(
        lambda acc, c: F.replace(acc, F.lit(c), F.lit(" ")), "\t\n\v\f\r", text
    )
    return F.array_remove(F.split(normalized, " "), "")


def digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``content``."""
    return F.unhex(F.sha2(content, 256))


def uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` is ``fold``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def materialize(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write a corpus-sized intermediate DataFrame to shared storage, clean up its shuffle files and read it back.

    With ``large_rows``, the Parquet writer checks the page size after every row instead of after 100 rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    if large_rows:
        writer = writer.option("parquet.page.size.row.check.min", 1).option(
            "parquet.page.size.row.check.max", 1
        )
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        writer.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_row_ids(df: DataFrame, id_column: str = "serial") -> DataFrame:
    """Materialize ``df`` with a unique row id, so that even duplicate rows can be distinguished."""
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()))


def sample_by_hash(df: DataFrame, num_rows: int, *key_columns: str) -> DataFrame:
    """Return a deterministic training sample: the ``num_rows`` rows with the lowest hash of ``key_columns``."""
    # Pre-filter to slightly more than ``num_rows`` rows, so the final sort stays close to the sample size.
    fraction = (num_rows + 8 * math.sqrt(num_rows) + 16) / max(df.count(), 1)
    return (
        df.filter(uniform(*key_columns) < fraction)
        .orderBy(uniform(*key_columns))
        .limit(num_rows)
    )


def select_one_row_per_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` for each ``key`` value in the single-column ``selected_keys``.

    Ties between rows with the same key are broken by row hash, so the result is deterministic.
    """
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    window = Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    matching = keyed.join(selected_keys.toDF("key"), "key", "left_semi")
    return (
        matching.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )
