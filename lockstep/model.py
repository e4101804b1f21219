"""Data classes for job configuration and state: tables, sources, checkpoints and faults."""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lockstep.errors import UnsupportedTable

MIN_KEY = -(2**63)
MAX_KEY = 2**63 - 1
IDENTIFIER = "[A-Za-z_][A-Za-z0-9_]*"

# Log record size limits in UTF-8 bytes. Readers accept up to MAX_READ_BYTES; capture writes up to MAX_WRITE_BYTES
# to stay within broker limits. ANY_ROW_BYTES fits any decodable row, even if all its text is JSON-escaped.
MAX_READ_BYTES = 1_048_576
MAX_WRITE_BYTES = 921_600
ANY_ROW_BYTES = 8_388_608

# The PostgreSQL types that can be replicated, with their catalog OIDs.
TYPE_OIDS = {
    "bool": 16,
    "bytea": 17,
    "char": 18,
    "int8": 20,
    "int2": 21,
    "int4": 23,
    "text": 25,
    "json": 114,
    "float4": 700,
    "float8": 701,
    "bpchar": 1042,
    "varchar": 1043,
    "date": 1082,
    "time": 1083,
    "timestamp": 1114,
    "timestamptz": 1184,
    "interval": 1186,
    "timetz": 1266,
    "numeric": 1700,
    "uuid": 2950,
    "jsonb": 3802,
}

# Types that map losslessly to Spark types. All others keep the source's text representation.
_SPARK_TYPES = {
    "bool": BooleanType(),
    "bytea": BinaryType(),
    "int8": LongType(),
    "int2": ShortType(),
    "int4": IntegerType(),
    "text": StringType(),
    "float4": FloatType(),
    "float8": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "timestamptz": TimestampType(),
}
_MAX_DECIMAL_DIGITS = 38


@dataclass(frozen=True)
class Field:
    """A column of a source table.

    ``precision`` and ``scale`` apply to ``numeric``. Set ``as_text`` to replicate a column as text
    if it contains values that Spark cannot represent, such as ``infinity`` or BC dates.
    ``ordinal`` is the column's position in the catalog, needed only if dropped columns left gaps.
    """

    name: str
    type_name: str
    nullable: bool = True
    precision: int | None = None
    scale: int = 0
    as_text: bool = False
    ordinal: int | None = None

    @property
    def type_oid(self) -> int:
        return TYPE_OIDS[self.type_name]

    @property
    def is_integer(self) -> bool:
        """Whether this is an integer column. The log serializes integers as numbers and all other types as text."""
        return self.type_name in ("int2", "int4", "int8")

    @property
    def spark_type(self) -> DataType:
        if self.as_text:
            return StringType()
        if (
            self.type_name == "numeric"
            and self.precision
            and self.precision <= _MAX_DECIMAL_DIGITS
        ):
            return DecimalType(self.precision, self.scale)
        return _SPARK_TYPES.get(self.type_name, StringType())


@dataclass(frozen=True)
class Table:
    """The fixed schema of a replicated table. Requires supported types and a single non-null ``int8`` primary key."""

    name: str
    fields: tuple[Field, ...]
    key: str = "id"
    namespace: str = "public"

    def __post_init__(self) -> None:
        for name in (self.namespace, self.name, *self.names):
            if not re.fullmatch(IDENTIFIER, name):
                raise UnsupportedTable(f"{name!r} is not a plain identifier")
        unsupported = [
            field.name for field in self.fields if field.type_name not in TYPE_OIDS
        ]
        if unsupported:
            raise UnsupportedTable(
                f"{self.name} has columns of unsupported types: {unsupported}"
            )
        keys = [
            (field.spark_type, field.nullable)
            for field in self.fields
            if field.name == self.key
        ]
        if keys != [(LongType(), False)]:
            raise UnsupportedTable(
                f"{self.name} needs {self.key!r} as a non-null int8 key"
            )

    @classmethod
    def from_schema(
        cls, name: str, schema: StructType, key: str, namespace: str = "public"
    ) -> Table:
        """Build a table definition from a Spark schema, such as that of a Parquet dataset."""
        type_names = {
            spark_type: type_name for type_name, spark_type in _SPARK_TYPES.items()
        }

        def to_field(column: StructField) -> Field:
            data_type = column.dataType
            nullable = column.nullable and column.name != key
            if isinstance(data_type, DecimalType):
                return Field(
                    column.name,
                    "numeric",
                    nullable,
                    data_type.precision,
                    data_type.scale,
                )
            return Field(
                column.name,
                type_names.get(data_type, data_type.simpleString()),
                nullable,
            )

        return cls(name, tuple(to_field(column) for column in schema), key, namespace)

    @classmethod
    def from_dict(cls, data: dict) -> Table:
        """Deserialize a table definition from the output of ``dataclasses.asdict``."""
        return cls(
            **{**data, "fields": tuple(Field(**field) for field in data["fields"])}
        )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key_index(self) -> int:
        return self.names.index(self.key)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.spark_type) for field in self.fields]
        )

    @property
    def fingerprint(self) -> str:
        """The schema id, pinned by jobs and included in every logged row change."""
        descriptor = {
            "namespace": self.namespace,
            "table": self.name,
            "replica_identity": "f",
            "columns": [
                {
                    "ordinal": field.ordinal or position,
                    "name": field.name,
                    "type_name": field.type_name,
                    "type_oid": field.type_oid,
                    "nullable": field.nullable,
                    "primary_key": field.name == self.key,
                }
                for position, field in enumerate(self.fields, start=1)
            ],
        }
        serialized = json.dumps(descriptor, separators=(",", ":"))
        return hashlib.sha256(serialized.encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Source:
    """The database cluster and capture generation within which an LSN uniquely identifies a transaction."""

    system_id: str
    generation: str = "gen:0"


@dataclass(frozen=True)
class Job:
    """A replication job's pinned identity and checkpoint.

    ``next_offset`` is the first log offset not yet applied. ``completed_through`` is the key up to
    which the backfill is complete, or None until a backfill step has computed it. While ``gate``
    is set, the job applies nothing at or after that offset.
    """

    job_id: str
    dest_table: str
    system_id: str
    generation: str
    schema_id: str
    attempt: str
    upper_bound: int = 0
    discovery_cursor: int | None = None
    discovery_complete: bool = False
    next_offset: int = 0
    active: bool = True
    completed_through: int | None = None
    last_lsn: str | None = None
    gate: int | None = None
    max_record_bytes: int = MAX_READ_BYTES

    @classmethod
    def fresh(
        cls, job_id: str, table: Table, source: Source, next_offset: int = 0
    ) -> Job:
        """Create a job on its first attempt, with nothing planned or applied yet."""
        return cls(
            job_id=job_id,
            dest_table=table.name,
            system_id=source.system_id,
            generation=source.generation,
            schema_id=table.fingerprint,
            attempt=f"{source.generation}:attempt:0",
            next_offset=next_offset,
        )

    @property
    def identity(self) -> tuple[str, str, str]:
        return self.system_id, self.generation, self.schema_id

    @property
    def next_attempt(self) -> str | None:
        """The next attempt id, or None if the current id does not match ``gen:G:attempt:N``."""
        match = re.fullmatch("gen:([0-9]{1,9}):attempt:([0-9]{1,9})", self.attempt)
        return match and f"gen:{int(match[1])}:attempt:{int(match[2]) + 1}"


@dataclass(frozen=True)
class Fault:
    """The position of the first message or log record that blocks a job, and the rule it violates."""

    position: int
    rule: str

    def __str__(self) -> str:
        return f"{self.rule} at {self.position}"
