"""Check which tables can be replicated and whether their destination schemas match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.operators import catalog
from lockstep.operators.keys import profile_keys
from lockstep.queries.warehouse import Warehouse

PROPOSED_KEYS = {"orders": "o_orderkey", "lineitem": "l_orderkey", "events": "event_id"}


def check_table_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table with ``ok`` or the first reason it cannot be replicated."""
    return catalog.check_contracts(Warehouse(spark, data_dir).catalog("source"))


def fingerprint_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source and destination table's fingerprint, used as the schema ID in jobs and log records."""
    return catalog.compute_schema_fingerprints(
        Warehouse(spark, data_dir).catalog(), "db_side"
    )


def diff_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schema differences between source and destination, by table and column position."""
    warehouse = Warehouse(spark, data_dir)
    return catalog.diff_schemas(
        warehouse.catalog("source"), warehouse.catalog("destination")
    )


def check_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the proposed key of each file-based table is non-null and unique."""
    warehouse = Warehouse(spark, data_dir)
    profiles = (
        profile_keys(warehouse.read(table_name), key).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, key in PROPOSED_KEYS.items()
    )
    return reduce(DataFrame.union, profiles)
