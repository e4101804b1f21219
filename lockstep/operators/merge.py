"""Upserts and deletes on a table with a primary key.

Each operation uses a single anti-join against only the keys. Spark broadcasts the keys when their
measured size allows, which avoids shuffling the large target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.compare import require_same_schema
from lockstep.operators.keys import require_primary_key


def delete_keys(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return ``target`` without the rows whose ``key`` is in ``keys``. Unmatched and duplicate keys are allowed."""
    return target.join(keys.select(key).distinct(), key, "left_anti").select(
        *target.columns
    )


def upsert_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates``, replacing matched rows in full. Raise on a schema mismatch or a null or duplicate key."""
    require_same_schema(updates, target)
    require_primary_key(updates, key)
    return updates.unionByName(target.join(updates.select(key), key, "left_anti"))


def apply_edits(target: DataFrame, edits: DataFrame, key: str) -> DataFrame:
    """Apply ``(key, op, row)`` edits, at most one per key. A delete removes the row; any other op upserts it."""
    unchanged = target.join(edits.select(F.col("key").alias(key)), key, "left_anti")
    return edits.filter("op != 'delete'").select("row.*").unionByName(unchanged)
