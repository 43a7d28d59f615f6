"""The typed warehouse table and its load history.

The table is a set of plain Parquet directories::

    <location>/v<version>/history/load=<n>    the status of each file in load n
    <location>/v<version>/rows/load=<n>       the rows added by load n

A load becomes visible to ``read`` and to SQL once its rows directory has a success marker. An
interrupted load is overwritten by the next, so retries never duplicate rows. Resetting or overwriting
the table starts a new version, and readers see the old one until the new one is committed.

All state is stored in these directories, so another session can resume where this one stopped.
Concurrent writers are not supported.
"""

import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline

from rooftally.functions.keys import SUCCESS_MARKER
from rooftally.functions.parsing import quoted
from rooftally.schema import WAREHOUSE_TYPES, to_ddl
from rooftally.sources import files
from rooftally.sources.catalog import publish_partitions

# One history row per file and load. The status is loaded, skipped, missing, aborted or taken_back.
HISTORY_TYPES = {
    "object_key": "string",
    "tried_by": "string",
    "status": "string",
    "reason": "string",
    "rows_staged": "bigint",
    "rows_loaded": "bigint",
}

# Lineage columns stored with each loaded row, but not part of the table's declared schema.
ORIGIN_TYPES = {"object_key": "string", "row_no": "bigint"}

# Number of loads between sorted snapshots of all loaded file keys.
LOADS_PER_KEY_LIST = 32


class CountMismatchError(RuntimeError):
    """Raised when the number of rows written by a load differs from the expected count."""


class TablePosition(NamedTuple):
    """A table version and a load number within it. Both are 1-based, and 0 means none yet."""

    version: int
    load: int


class WarehouseTable:
    """A versioned Parquet table at ``location``, registered in the session catalog as the view ``name``.

    If ``types`` is omitted, the stored schema is used, falling back to the default 28 columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        types: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.name = (
            name or f"market_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        self.types = dict(types or self._stored_types() or WAREHOUSE_TYPES)
        self._published = TablePosition(0, 0)
        self._own_loads: list[TablePosition] = []

    def exists(self) -> bool:
        """Return whether the table has been created or loaded."""
        return bool(self._position().version)

    def create(self) -> "WarehouseTable":
        """Create an empty table with no load history, replacing any existing table."""
        self.complete(TablePosition(self._position().version + 1, 0), self.types)
        return self

    def register(self) -> "WarehouseTable":
        """Register the table's committed loads in the catalog, creating the table if it does not exist."""
        position = self._position()
        if not position.version:
            return self.create()
        self._published = TablePosition(0, 0)
        self._publish(position)
        return self

    def begin_load(self, *, replace: bool = False) -> "PendingLoad":
        """Start a load that appends to the table, or overwrites it if ``replace`` is set."""
        version, load = self._position()
        return PendingLoad(
            self,
            (
                TablePosition(version + 1, 1)
                if replace or not version
                else TablePosition(version, load + 1)
            ),
        )

    def write(self, rows: DataFrame, *, replace: bool = False) -> None:
        """Append rows directly, without staged files, or overwrite the table if ``replace`` is set."""
        self.begin_load(replace=replace).write([rows]).commit()

    def read(self, *, with_origin: bool = False) -> DataFrame:
        """Read the current snapshot. ``with_origin`` adds the lineage columns ``object_key``, ``row_no`` and ``load``."""
        df = self._read("rows", ORIGIN_TYPES | self.types)
        return df if with_origin else df.select(*self.types)

    def history(self) -> DataFrame:
        """Return the status of each file in each ``load`` since the table was created or overwritten."""
        return self._read("history", HISTORY_TYPES)

    def load_count(self) -> int:
        """Return the number of committed loads in the current version."""
        return self._position().load

    def query(self, statement: str) -> DataFrame:
        """Run SQL that references the table by name. Raises ``FileNotFoundError`` if the table does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.location}")
        return self.register().spark.sql(statement)

    def describe(self) -> DataFrame:
        """Return each catalog column's name, position, type and non-null count, with the table's row count."""
        table_df = self.spark.table(self.register().name)
        stats_exprs = (
            f"struct('{name}' AS col_name, {position} AS col_position, '{data_type}' AS data_type, "
            f"count({quoted(name)}) AS filled_rows, count(*) AS number_of_records)"
            for position, (name, data_type) in enumerate(table_df.dtypes, start=1)
        )
        return table_df.agg(array(*map(expr, stats_exprs)).alias("columns")).select(
            inline("columns")
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded versions. The table no longer reads them, so they can be expired."""
        current_version = self._position().version
        return [
            f"{self.location}/v{version}"
            for version in self._versions()
            if version < current_version
        ]

    def remove_own_superseded_rows(self) -> None:
        """Delete the rows that this instance wrote to versions that are now superseded."""
        for position in [
            load for load in self._own_loads if load.version < self._published.version
        ]:
            files.remove(self.spark, self.folder("rows", *position))
            self._own_loads.remove(position)

    def folder(self, component: str, version: int, load: int = 0) -> str:
        """Return the path of a version's component, such as ``rows``, or of one of its load partitions."""
        return f"{self.location}/v{version}/{component}" + (
            f"/load={load}" if load else ""
        )

    def complete(self, position: TablePosition, types: Mapping[str, str]) -> None:
        """Commit a written load or an empty version, and publish it to the catalog."""
        if position.load <= 1 and not files.is_complete(
            self.spark, self.folder("rows", position.version)
        ):
            files.write_marker(
                self.spark,
                self.folder("columns.json", position.version),
                json.dumps(types),
            )
        files.write_marker(
            self.spark, f"{self.folder('rows', *position)}/{SUCCESS_MARKER}"
        )
        self.types = dict(types)
        if position.load:
            self._own_loads.append(position)
        self._publish(position)

    def _publish(self, position: TablePosition) -> None:
        last_published = (
            self._published.load if self._published.version == position.version else 0
        )
        new_loads = range(last_published + 1, position.load + 1)
        rows_path = self.folder("rows", position.version)
        publish_partitions(
            self.spark, self.name, rows_path, self.types, ("load", "int"), new_loads
        )
        self._published = position

    def _stored_types(self) -> dict[str, str]:
        return json.loads(
            files.read_marker(
                self.spark, self.folder("columns.json", self._position().version)
            )
            or "{}"
        )

    def _versions(self) -> list[int]:
        paths = files.glob(self.spark, f"{files.escape_glob(self.location)}/v*")
        suffixes = (path.rpartition("/v")[2] for path in paths)
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def _position(self) -> TablePosition:
        """Return the version and load number of the latest commit."""
        for version in reversed(self._versions()):
            if (load_count := self._loads_in(version)) or files.is_complete(
                self.spark, self.folder("rows", version)
            ):
                return TablePosition(version, load_count)
        return TablePosition(0, 0)

    def _loads_in(self, version: int) -> int:
        """Count a version's committed loads. Loads commit in order, so binary search avoids a directory listing."""

        def is_uncommitted(load: int) -> bool:
            return not files.is_complete(self.spark, self.folder("rows", version, load))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def _read(self, component: str, types: Mapping[str, str]) -> DataFrame:
        version, last_load = self._position()
        stored_df = files.read_parquet(
            self.spark,
            self.folder(component, version),
            to_ddl({**types, "load": "int"}),
        )
        return stored_df.filter(col("load") <= last_load)


class PendingLoad:
    """A load that is not visible until ``commit``. A load that overwrites the table may change its ``types``."""

    def __init__(self, table: WarehouseTable, position: TablePosition):
        self.table = table
        self.position = position
        self.types = dict(table.types)
        self._history_folder, self._rows_folder = (
            table.folder(component, *position) for component in ("history", "rows")
        )
        self._has_history = False

    def held_keys(self) -> DataFrame | None:
        """Return the ``object_key`` of each previously loaded file, or None if this is the first load."""
        return (
            self._keys_through(self.position.load - 1)
            if self.position.load > 1
            else None
        )

    def record(self, history: DataFrame) -> DataFrame:
        """Write each file's status to the load history, and return the stored rows."""
        self._has_history = True
        return files.overwrite_parquet(
            history.select(*HISTORY_TYPES), self._history_folder
        )

    def write(self, parts: Iterable[DataFrame]) -> "PendingLoad":
        """Cast one or more DataFrames to the table's types and write them, keeping any lineage columns."""
        cast_exprs = [
            f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
            for name, data_type in self.types.items()
        ]
        for index, df in enumerate(parts):
            writer = df.selectExpr(
                *(name for name in ORIGIN_TYPES if name in df.columns), *cast_exprs
            ).write
            writer.option(files.SUCCESS_MARKER_SETTING, False).parquet(
                self._rows_folder, "append" if index else "overwrite"
            )
        return self

    def commit(self, expected_rows: int | None = None) -> None:
        """Commit the load, or raise ``CountMismatchError`` if the written row count differs from ``expected_rows``."""
        spark = self.table.spark
        if expected_rows is not None:
            written_rows = files.read_parquet(
                spark, self._rows_folder, to_ddl(self.types)
            ).count()
            if written_rows != expected_rows:
                raise CountMismatchError(
                    f"{expected_rows} rows were expected, but {written_rows} were written"
                )
        if not self._has_history and files.exists(spark, self._history_folder):
            # Clear stale history from an abandoned load so that its files are not treated as loaded.
            self.record(files.empty_dataframe(spark, to_ddl(HISTORY_TYPES)))
        self.table.complete(self.position, self.types)

    def _keys_through(self, last: int) -> DataFrame:
        """Return keys loaded through ``last``, using the latest key snapshot and later history to avoid a full scan."""
        spark = self.table.spark
        version = self.position.version
        snapshot_load = max(last - 1, 0) // LOADS_PER_KEY_LIST * LOADS_PER_KEY_LIST
        while snapshot_load and not files.is_complete(
            spark, self.table.folder("keys", version, snapshot_load)
        ):
            snapshot_load -= LOADS_PER_KEY_LIST
        history_df = files.read_partitions(
            spark,
            self.table.folder("history", version),
            HISTORY_TYPES,
            ("load", "int"),
            range(snapshot_load + 1, last + 1),
        )
        keys_df = history_df.filter(col("status") == "loaded").select("object_key")
        if snapshot_load:
            keys_df = keys_df.union(
                files.read_parquet(
                    spark,
                    self.table.folder("keys", version, snapshot_load),
                    keys_df.schema,
                )
            )
        if last % LOADS_PER_KEY_LIST:
            return keys_df
        snapshot_path = self.table.folder("keys", version, last)
        if not files.is_complete(spark, snapshot_path):
            files.overwrite_parquet(keys_df.orderBy("object_key"), snapshot_path)
        return files.read_parquet(spark, snapshot_path, keys_df.schema)
