"""Atomic publishing of multiple Parquet tables and a checkpoint.

A job's rows, ledger and position must always be consistent, so it writes new Parquet directories first
and then commits one small JSON version file that references them. Readers only follow version files,
so partial writes are never visible. Concurrency control is optimistic: two writers that start from the
same version race to create the same file, and the second is rejected. Published directories are immutable.

    <folder>/_versions/0000000007.json
    <folder>/_parts/<table>-<writer>/<number>/*.parquet

Each process numbers its parts sequentially, and a version references them as ranges of part numbers.
This keeps the version file small no matter how many batches a stream appends.
"""

from __future__ import annotations

import dataclasses
import itertools
import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lockstep.errors import StaleWriter
from lockstep.model import Fault
from lockstep.workspace import Folder, OwnedFolder, run_concurrently, empty

VERSIONS_DIR = "_versions"
PARTS_DIR = "_parts"

# Default partition column for ``write_split``. No replicated column can have this name.
SPLIT_COLUMN = "split-no"

# SQL expression for a row's source file path, relative to the versioned root directory.
FILE_PATH_EXPR = f"regexp_extract(_metadata.file_path, '.*/({PARTS_DIR}/.*)', 1)"

_WRITER_ID = uuid.uuid4().hex
_own_parts: set[str] = set()
_part_counters: dict[str, Iterator[int]] = defaultdict(itertools.count)


@dataclass(frozen=True)
class Parts:
    """One table in a version: the directories written so far, plus any rows not yet written."""

    schema: StructType
    paths: tuple[str, ...] = ()
    unwritten: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame | Parts) -> Parts:
        return rows if isinstance(rows, Parts) else cls(rows.schema, unwritten=rows)

    def __add__(self, other: Parts) -> Parts:
        if self.unwritten is None or other.unwritten is None:
            unwritten = other.unwritten if self.unwritten is None else self.unwritten
        else:
            unwritten = self.unwritten.unionByName(other.unwritten)
        return Parts(self.schema, self.paths + other.paths, unwritten)

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.paths:
            return (
                empty(spark, self.schema) if self.unwritten is None else self.unwritten
            )
        stored_rows = spark.read.schema(self.schema).parquet(*self.paths)
        return (
            stored_rows
            if self.unwritten is None
            else stored_rows.unionByName(self.unwritten)
        )


@dataclass(frozen=True)
class Version:
    """Named tables and JSON metadata (``facts``) as of version ``number``, plus any unpublished changes.

    A version is immutable. Its methods return modified copies, which are not visible to readers until
    ``publish`` is called. Version 0 means that nothing has been published to the directory.
    """

    folder: Folder
    number: int = 0
    facts: Mapping[str, Any] = field(default_factory=dict)
    tables: Mapping[str, Parts] = field(default_factory=dict)
    changed: bool = False

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> Self:
        folder = Folder(spark, path)
        version_files = _list_version_files(folder)
        return (
            cls.parse(folder, folder.read_text(version_files[-1]))
            if version_files
            else cls(folder)
        )

    @classmethod
    def history(cls, spark: SparkSession, path: str) -> Iterator[Self]:
        """Iterate over all published versions, oldest first."""
        folder = Folder(spark, path)
        return (
            cls.parse(folder, folder.read_text(name))
            for name in _list_version_files(folder)
        )

    @classmethod
    def parse(cls, folder: Folder, text: str) -> Self:
        payload = json.loads(text)
        tables = {
            name: Parts(
                StructType.fromJson(table["schema"]),
                tuple(_expand_path_ranges(table["parts"], folder)),
            )
            for name, table in payload["tables"].items()
        }
        return cls(folder, payload["number"], payload["facts"], tables)

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def reopened(self) -> Self:
        """Load the latest published version, as a restart would. Return ``self`` if there is no newer one."""
        number = self.number
        while self.folder.has(_version_file_path(number + 1)):
            number += 1
        return (
            self
            if number == self.number
            else self.parse(
                self.folder, self.folder.read_text(_version_file_path(number))
            )
        )

    def update(self, update_fn: Callable[[Self], Self]) -> Self:
        """Apply a small update to the latest version and publish it, retrying on concurrent write conflicts."""
        while True:
            updated = update_fn(self.reopened())
            with suppress(StaleWriter):
                return updated.publish()

    @property
    def fault(self) -> Fault | None:
        """The message or record that last stopped the job writing to this directory."""
        fault_fields = self.facts.get("fault")
        return fault_fields and Fault(**fault_fields)

    def with_fault(self, fault: Fault | None) -> Self:
        return self.note(fault=fault and dataclasses.asdict(fault))

    @property
    def totals(self) -> Counter[str]:
        """The counters accumulated by ``count`` across all steps so far."""
        return Counter(self.facts.get("totals", {}))

    def count(self, **increments: int) -> Self:
        return (
            self.note(totals=dict(self.totals + Counter(increments)))
            if any(increments.values())
            else self
        )

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read(self.spark)

    def holds(self, name: str) -> bool:
        """Return whether the table exists and may have rows."""
        return name in self.tables and bool(
            self.tables[name].paths or self.tables[name].unwritten is not None
        )

    def note(self, **facts: Any) -> Self:
        changed = self.changed or any(
            self.facts.get(name) != value for name, value in facts.items()
        )
        return dataclasses.replace(self, facts={**self.facts, **facts}, changed=changed)

    def replace(self, **tables: DataFrame | Parts) -> Self:
        replacements = {name: Parts.of(rows) for name, rows in tables.items()}
        return dataclasses.replace(
            self, tables={**self.tables, **replacements}, changed=True
        )

    def append(self, **tables: DataFrame | Parts) -> Self:
        """Append rows to tables. Only the new rows will be written."""
        return self.replace(
            **{
                name: (
                    self.tables[name] + Parts.of(rows) if name in self.tables else rows
                )
                for name, rows in tables.items()
            }
        )

    def appended_since(self, base_version: Version, name: str) -> Parts:
        """Return the parts appended to a table since ``base_version``. Raise ``StaleWriter`` if it was replaced."""
        base_paths = base_version.tables[name].paths
        current_paths = self.tables[name].paths
        if current_paths[: len(base_paths)] != base_paths:
            raise StaleWriter(
                f"another job has replaced the {name} of {self.folder.path}"
            )
        return Parts(self.tables[name].schema, current_paths[len(base_paths) :])

    def write(self, **tables: DataFrame) -> list[Parts]:
        """Write tables concurrently. They are not visible until a published version references them."""

        def write_table(name: str) -> Parts:
            path = self._new_part(name)
            tables[name].write.parquet(path)
            return Parts(tables[name].schema, (path,))

        return run_concurrently(self.spark, write_table, tables)

    def write_split(
        self, name: str, rows: DataFrame, partition_column: str = SPLIT_COLUMN
    ) -> dict[int, Parts]:
        """Write one part per value of ``partition_column`` in a single Spark job."""
        path = self._new_part(name)
        schema = rows.drop(partition_column).schema
        rows.write.partitionBy(partition_column).parquet(path)
        parts_by_value = defaultdict(lambda: Parts(schema))
        for entry in Folder(self.spark, path).names():
            if entry.startswith(partition_column):
                parts_by_value[int(entry.partition("=")[2])] = Parts(
                    schema, (f"{path}/{entry}",)
                )
        return parts_by_value

    def written(self) -> Self:
        """Flush all pending rows to files and return the resulting version without publishing it."""
        pending = {
            name: parts.unwritten
            for name, parts in self.tables.items()
            if parts.unwritten is not None
        }
        tables = {
            name: Parts(parts.schema, parts.paths)
            for name, parts in self.tables.items()
        }
        for name, new_parts in zip(pending, self.write(**pending)):
            tables[name] += new_parts
        return dataclasses.replace(self, tables=tables)

    def publish(self) -> Self:
        """Commit all changes atomically. This is a no-op if nothing has changed."""
        if not self.changed:
            return self
        published = dataclasses.replace(
            self.written(), number=self.number + 1, changed=False
        )
        if not self.folder.create(
            _version_file_path(published.number), published._to_json()
        ):
            raise StaleWriter(
                f"another writer has published version {published.number} of {self.folder.path}"
            )
        return published

    def remove_own_part(self, path: str) -> None:
        """Delete a part that no longer has readers, but only if this process wrote it."""
        if path in _own_parts:
            _own_parts.remove(path)
            OwnedFolder(self.spark, path).remove()

    def _new_part(self, name: str) -> str:
        writer_dir = f"{self.folder.path}/{PARTS_DIR}/{name}-{_WRITER_ID}"
        path = f"{writer_dir}/{next(_part_counters[writer_dir])}"
        _own_parts.add(path)
        return path

    def _to_json(self) -> str:
        tables = {
            name: {
                "schema": parts.schema.jsonValue(),
                "parts": _encode_path_ranges(parts.paths, self.folder),
            }
            for name, parts in self.tables.items()
        }
        return json.dumps(
            {"number": self.number, "facts": self.facts, "tables": tables}
        )


def _encode_path_ranges(paths: Iterable[str], folder: Folder) -> list[dict]:
    ranges = []
    for path in paths:
        prefix = path.rstrip("0123456789")
        prefix, part_no = prefix.removeprefix(f"{folder.path}/"), int(
            path[len(prefix) :]
        )
        if ranges and (ranges[-1]["prefix"], ranges[-1]["last"] + 1) == (
            prefix,
            part_no,
        ):
            ranges[-1]["last"] = part_no
        else:
            ranges.append({"prefix": prefix, "first": part_no, "last": part_no})
    return ranges


def _expand_path_ranges(ranges: Iterable[dict], folder: Folder) -> Iterator[str]:
    for path_range in ranges:
        prefix = (
            f"{folder.path}/{path_range['prefix']}"
            if path_range["prefix"].startswith(PARTS_DIR)
            else path_range["prefix"]
        )
        yield from (
            f"{prefix}{part_no}"
            for part_no in range(path_range["first"], path_range["last"] + 1)
        )


def _version_file_path(number: int) -> str:
    return f"{VERSIONS_DIR}/{number:010d}.json"


def _list_version_files(folder: Folder) -> list[str]:
    return [
        f"{VERSIONS_DIR}/{name}"
        for name in folder.names(VERSIONS_DIR)
        if name.endswith(".json")
    ]
