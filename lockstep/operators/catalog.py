"""Schema validation for a catalog export that has one row per column of each table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.errors import UnsupportedTable
from lockstep.functions.rules import first_matching_rule, matches_fully
from lockstep.model import IDENTIFIER, TYPE_OIDS, Field, Table
from lockstep.operators.ordered import Blocks, scan, sum_before

TABLE_KEY_COLUMNS = ["schema_name", "table_name"]
COLUMN_DEFINITION = "struct(column_name, type_name, type_oid, is_nullable, is_key)"


def check_contracts(catalog: DataFrame) -> DataFrame:
    """Return a verdict per table: ``ok`` if it can be replicated, otherwise the first rule it violates."""
    is_supported = " or ".join(
        f"type_oid = {oid} and type_name = '{name}'" for name, oid in TYPE_OIDS.items()
    )
    rules = {
        "bad_name": f"not ({matches_fully('schema_name', IDENTIFIER)} and {matches_fully('table_name', IDENTIFIER)})",
        "replica_identity": "not full_identity",
        "no_key": "key_count = 0",
        "composite_key": "key_count > 1",
        "unsupported_type": "unsupported_count > 0",
        "key_type": f"key.type_oid != {TYPE_OIDS['int8']}",
        "nullable_key": "key.is_nullable",
    }
    return (
        catalog.groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            F.expr("count(*) as column_count"),
            F.expr(f"count_if(not ({is_supported})) as unsupported_count"),
            F.expr("bool_and(replica_identity = 'f') as full_identity"),
            F.expr("count_if(is_key) as key_count"),
            F.expr(f"max({COLUMN_DEFINITION}) filter (where is_key) as key"),
        )
        .selectExpr(
            *TABLE_KEY_COLUMNS,
            "column_count",
            "unsupported_count",
            "if(key_count = 1, key.column_name, null) as key_column",
            f"{first_matching_rule(rules, otherwise='ok')} as verdict",
        )
    )


def compute_schema_fingerprints(catalog: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the schema ID of each table in each group, matching ``Table.fingerprint``.

    The ID is null if a name would need escaping, since JSON writers escape differently.
    Hashing is order-sensitive, so each table's columns (at most 1,600 in PostgreSQL) are collected and sorted.
    """
    column_struct = "struct(ordinal, column_name as name, type_name, type_oid, is_nullable as nullable, is_key as primary_key)"
    descriptor = "to_json(struct(schema_name as namespace, table_name as table, replica_identity, columns))"
    safe_pattern = "[A-Za-z0-9_]*"
    return (
        catalog.groupBy(*group_columns, *TABLE_KEY_COLUMNS)
        .agg(
            F.expr(f"sort_array(collect_list({column_struct})) as columns"),
            F.expr("min_by(replica_identity, ordinal) as replica_identity"),
            F.expr(
                f"bool_and({matches_fully('column_name || type_name', safe_pattern)}) as plain_columns"
            ),
        )
        .selectExpr(
            *group_columns,
            *TABLE_KEY_COLUMNS,
            f"""if(plain_columns and {matches_fully("schema_name || table_name || replica_identity", safe_pattern)},
                left(sha2({descriptor}, 256), 16), null) as fingerprint""",
        )
    )


def require_replicable(catalog: DataFrame, namespace: str, name: str) -> None:
    """Raise ``UnsupportedTable`` if the table is missing from the catalog or cannot be replicated."""
    results = check_contracts(_get_table_columns(catalog, namespace, name)).collect()
    verdict = results[0].verdict if results else "not in the catalog"
    if verdict != "ok":
        raise UnsupportedTable(f"{namespace}.{name} cannot be replicated: {verdict}")


def load_table(catalog: DataFrame, namespace: str, name: str) -> Table:
    """Load a replicable table's schema. The catalog omits precision, so ``numeric`` columns remain text."""
    require_replicable(catalog, namespace, name)
    columns = sorted(
        _get_table_columns(catalog, namespace, name).collect(),
        key=lambda column: column.ordinal,
    )
    fields = (
        Field(
            column.column_name,
            column.type_name,
            column.is_nullable,
            ordinal=column.ordinal,
        )
        for column in columns
    )
    return Table(
        name,
        tuple(fields),
        next(column.column_name for column in columns if column.is_key),
        namespace,
    )


def _get_table_columns(catalog: DataFrame, namespace: str, name: str) -> DataFrame:
    return catalog.filter(
        (F.col("schema_name") == namespace) & (F.col("table_name") == name)
    )


def with_column_positions(catalog: DataFrame) -> DataFrame:
    """Return each column's ``layout`` and 1-based ``column_no``, closing ordinal gaps left by dropped columns."""
    definitions = catalog.selectExpr(
        *TABLE_KEY_COLUMNS, "ordinal", f"{COLUMN_DEFINITION} as layout"
    )
    blocks = Blocks.of_hot_groups(definitions, "ordinal", TABLE_KEY_COLUMNS)
    ranked = scan(
        definitions,
        "ordinal",
        within=TABLE_KEY_COLUMNS,
        blocks=blocks,
        earlier=sum_before("1"),
    )
    return ranked.selectExpr("*", "int(earlier + 1) as column_no").drop(
        "ordinal", "earlier"
    )


def diff_schemas(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return schema differences by column position, matching source and destination tables by name."""
    all_tables = source.selectExpr(*TABLE_KEY_COLUMNS, "true as is_source").union(
        destination.selectExpr(*TABLE_KEY_COLUMNS, "false")
    )
    unmatched_tables = (
        all_tables.groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            F.expr("bool_or(is_source) as in_source"),
            F.expr("bool_or(not is_source) as in_destination"),
        )
        .filter("in_source != in_destination")
        .selectExpr(
            *TABLE_KEY_COLUMNS,
            "0 as column_no",
            "if(in_source, 'missing_table', 'extra_table') as difference",
        )
    )
    rules = {
        "missing_column": "theirs is null",
        "extra_column": "ours is null",
        "name": "ours.column_name != theirs.column_name",
        "type": "ours.type_name != theirs.type_name or ours.type_oid != theirs.type_oid",
        "nullable": "ours.is_nullable != theirs.is_nullable",
        "key": "ours.is_key != theirs.is_key",
    }
    return (
        with_column_positions(source)
        .withColumnRenamed("layout", "ours")
        .join(
            with_column_positions(destination).withColumnRenamed("layout", "theirs"),
            [*TABLE_KEY_COLUMNS, "column_no"],
            "full",
        )
        .selectExpr(
            *TABLE_KEY_COLUMNS,
            "column_no",
            f"{first_matching_rule(rules)} as difference",
            "ours.column_name as source_column",
            "theirs.column_name as dest_column",
        )
        .filter("difference is not null")
        .join(unmatched_tables, TABLE_KEY_COLUMNS, "left_anti")
        .unionByName(unmatched_tables, allowMissingColumns=True)
    )
