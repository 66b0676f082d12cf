"""A directory of Parquet tables with atomic multi-table commits.

There are two kinds of table. *Delivered* tables are plain ``NAME.parquet`` input files or directories, read
with their declared schema. *Published* tables are written by Spark to new directories and become visible
once a commit file in ``_commits`` references them. A job that fails before committing has no visible effect,
and files are never overwritten or deleted. If two writers run concurrently, the second to commit fails.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.schema import TABLE_DDL
from riskloom.session import map_concurrently, new_scratch_path, create_small_dataframe
from riskloom.sources.files import HadoopFileStore

log = logging.getLogger(__name__)

_COMMIT_FILE_PATTERN = re.compile(r"([0-9]{8,})\.json")
# Commits store paths under the warehouse root as relative paths so that the warehouse can be moved.
_RELATIVE_PATH_PREFIX = '"./'


def _as_json_prefix(directory: str) -> str:
    return json.dumps(f"{directory}/").removesuffix('"')


@dataclass(frozen=True)
class PartitionedWrite:
    """A pending write to a table partitioned by the SQL expression ``by``.

    ``rows`` are appended after the partitions in ``replaces`` are dropped; ``None`` drops all partitions.
    ``facts`` is metadata about the resulting table and is discarded on the table's next write.
    """

    rows: DataFrame
    by: str
    replaces: Collection[str] | None = None
    facts: Mapping[str, Any] = field(default_factory=dict)


class _RegisteredView(NamedTuple):
    warehouse: Warehouse
    tables: Collection[str]
    define: Callable[[Warehouse], DataFrame]


_view_registry: dict[tuple[SparkSession, str], _RegisteredView] = {}


def refresh_views(spark: SparkSession) -> None:
    """Refresh the session's views to the latest table versions. Only needed after commits by other processes."""
    for (session, name), view in list(_view_registry.items()):
        if session is spark:
            view.warehouse.reopened().register_view(name, view.tables, view.define)


class Warehouse:
    """A snapshot of the tables in ``root`` at its latest commit. Missing tables fall back to ``inputs``."""

    def __init__(
        self, spark: SparkSession, root: str, inputs: Warehouse | None = None
    ) -> None:
        self.spark = spark
        self.files = HadoopFileStore(spark, str(root))
        self.root = self.files.root
        self._inputs = inputs
        commit_matches = map(
            _COMMIT_FILE_PATTERN.fullmatch,
            self.files.list_names(f"{self.root}/_commits"),
        )
        self.version = max(
            (int(match[1]) for match in commit_matches if match), default=0
        )
        self._commit: dict[str, Any] = {"tables": {}, "notes": {}}
        if self.version:
            commit_json = self.files.read_text(self._commit_path(self.version))
            self._commit = json.loads(
                commit_json.replace(_RELATIVE_PATH_PREFIX, _as_json_prefix(self.root))
            )

    @classmethod
    def for_job(
        cls, spark: SparkSession, data_dir: str, target_dir: str | None
    ) -> Warehouse:
        """Read from ``data_dir`` and publish to ``target_dir``, which defaults to a new shared scratch directory."""
        target = cls(
            spark,
            target_dir or new_scratch_path(spark, "job"),
            inputs=cls(spark, data_dir),
        )
        log.info("results go to %s", target.root)
        return target

    def reopened(self) -> Warehouse:
        """Return a new snapshot of this warehouse and its inputs at their latest commits."""
        return Warehouse(
            self.spark, self.root, self._inputs and self._inputs.reopened()
        )

    @property
    def published(self) -> list[str]:
        """Names of the tables published in this warehouse, excluding its inputs."""
        return sorted(self._commit["tables"])

    def note(self, key: str) -> Any:
        """Return the commit metadata stored under ``key``, or ``None``."""
        return self._commit["notes"].get(key)

    def facts(self, name: str) -> Mapping[str, Any]:
        """Return the table metadata recorded by the table's latest write."""
        return (self._entry(name) or {}).get("facts", {})

    def holds(self, name: str) -> bool:
        """Return whether the table is published or delivered in this warehouse, excluding its inputs."""
        return name in self._commit["tables"] or self._is_delivered(name)

    def has(self, name: str) -> bool:
        """Return whether the table exists in this warehouse or its inputs."""
        return self.holds(name) or (self._inputs is not None and self._inputs.has(name))

    def partitions(self, name: str) -> dict[str, list[str]] | None:
        """Return a published table's directories by partition value, or ``None`` for any other table."""
        entry = self._entry(name)
        return entry["partitions"] if entry else None

    def delivered_path(self, name: str) -> str | None:
        if self._is_delivered(name):
            return f"{self.root}/{name}.parquet"
        return self._inputs.delivered_path(name) if self._inputs else None

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table or selected partitions of it. Delivered tables are unpartitioned and always read in full."""
        entry = self._entry(name)
        if entry is None:
            path = self.delivered_path(name)
            if path is None:
                raise FileNotFoundError(
                    f"there is no table {name!r} in {(self._inputs or self).root}"
                )
            return self.spark.read.schema(TABLE_DDL[name]).parquet(path)
        schema = StructType.fromJson(entry["schema"])
        selected_partitions = entry["partitions"] if partitions is None else partitions
        directories = [
            directory
            for partition in selected_partitions
            for directory in entry["partitions"].get(partition, ())
        ]
        return (
            self.spark.read.schema(schema).parquet(*directories)
            if directories
            else create_small_dataframe(self.spark, [], schema)
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame | PartitionedWrite],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Write the tables, then commit them atomically together with the ``notes`` metadata."""
        attempt_id = f"{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        entries = map_concurrently(
            self.spark,
            lambda name: self._write(
                name, tables[name], f"{self.root}/{name}/{attempt_id}"
            ),
            tables,
        )
        commit = {
            "tables": {**self._commit["tables"], **dict(zip(tables, entries))},
            "notes": {**self._commit["notes"], **(notes or {})},
        }
        commit_json = json.dumps(commit).replace(
            _as_json_prefix(self.root), _RELATIVE_PATH_PREFIX
        )
        self.files.create_atomically(
            self._commit_path(self.version + 1),
            commit_json,
            draft=f"{self.root}/_draft-{attempt_id}",
        )
        self._commit, self.version = commit, self.version + 1
        for (session, name), view in list(_view_registry.items()):
            if (
                session is self.spark
                and view.warehouse._reads_from(self.root)
                and tables.keys() & set(view.tables)
            ):
                view.warehouse.reopened().register_view(name, view.tables, view.define)

    def register_view(
        self,
        name: str,
        tables: Collection[str],
        build_view: Callable[[Warehouse], DataFrame],
    ) -> DataFrame:
        """Register a temp view that is refreshed whenever this session commits to one of ``tables``."""
        build_view(self).createOrReplaceTempView(name)
        _view_registry[self.spark, name] = _RegisteredView(self, tables, build_view)
        return self.spark.table(name)

    def _reads_from(self, root: str) -> bool:
        return root == self.root or (
            self._inputs is not None and self._inputs._reads_from(root)
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _is_delivered(self, name: str) -> bool:
        return name in TABLE_DDL and self.files.exists(f"{self.root}/{name}.parquet")

    def _entry(self, name: str) -> dict[str, Any] | None:
        return self._commit["tables"].get(name) or (
            self._inputs._entry(name) if self._inputs else None
        )

    def _write(
        self, name: str, data: DataFrame | PartitionedWrite, output_dir: str
    ) -> dict[str, Any]:
        if isinstance(data, DataFrame):
            data.write.parquet(output_dir)
            return {"schema": data.schema.jsonValue(), "partitions": {"": [output_dir]}}

        # Rebalancing splits skewed partitions across tasks and coalesces small ones.
        df = data.rows.withColumn("part", F.expr(data.by).cast("string"))
        df.hint("rebalance", "part").write.partitionBy("part").parquet(output_dir)
        existing_partitions = (
            {} if data.replaces is None else self.partitions(name) or {}
        )
        partitions = {
            value: list(directories)
            for value, directories in existing_partitions.items()
            if value not in data.replaces
        }
        for child in self.files.list_names(output_dir):
            if child.startswith("part="):
                partitions.setdefault(unquote(child.removeprefix("part=")), []).append(
                    f"{output_dir}/{child}"
                )
        return {
            "schema": data.rows.schema.jsonValue(),
            "partitions": partitions,
            "facts": dict(data.facts),
        }
