"""The table of scanned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_scans(scans: DataFrame, path: str) -> DataFrame:
    """Append scanned rows, partitioned by job and attempt, and return the full table.

    An abandoned attempt can then be dropped by deleting its partition. ``job_id`` and ``attempt`` are also
    stored in the data files, because partition values cannot distinguish an empty string from null.
    """
    partitioned = scans.selectExpr("*", "job_id as of_job", "attempt as of_attempt")
    partitioned.write.mode("append").partitionBy("of_job", "of_attempt").parquet(path)
    return (
        scans.sparkSession.read.schema(partitioned.schema)
        .parquet(path)
        .select(*scans.columns)
    )
