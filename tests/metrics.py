"""Helpers for inspecting Spark I/O metrics and physical plans."""

from collections import Counter

from lockstep.workspace import settings


def collect_scan_metrics(df):
    """Execute ``df`` and return the number of ``files`` and ``rows`` read by its file scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    totals = Counter()
    for metrics in (leaves.apply(index).metrics() for index in range(leaves.size())):
        if metrics.contains("numFiles"):
            totals.update(
                files=metrics.apply("numFiles").value(),
                rows=metrics.apply("numOutputRows").value(),
            )
    return totals


def bytes_read(spark):
    """Return the cumulative bytes this JVM has read across all Hadoop file systems."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
