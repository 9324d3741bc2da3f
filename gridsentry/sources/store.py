"""Transactional storage for the monitoring tables, backed by partitioned Parquet.

Spark writes each result to a new folder, ``<table>/write=<id>/chunk=<epoch second>``, and a single
metadata commit then publishes the folders of any number of tables atomically. A failed job
therefore changes nothing, readings and their alerts become visible together, and dashboards can
read while chunks are compacted or expired. Overwriting partitions in place provides none of these
guarantees.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession

from gridsentry.functions.times import in_range
from gridsentry.schemas import Table
from gridsentry.session import apply_defaults, cached
from gridsentry.sources.commits import MANIFESTS, Contents, Part, catch_up, try_commit
from gridsentry.sources.files import Folder, UniqueFolder, create_scratch_folder

# Each write task sorts all of its output, and the cost per row grows with the row count.
ROWS_PER_WRITER = 500_000


class ConcurrentModificationError(RuntimeError):
    """Another job committed a conflicting change first. Nothing was committed; retry the job."""


class Snapshot:
    """A point-in-time view of the tables, isolated from later commits.

    ``marks`` are progress markers, such as the last micro-batch applied, that jobs commit
    atomically with their data.
    """

    def __init__(self, folder: Folder, contents: Contents) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.contents = contents
        self.schemas = dict(contents.schemas)
        self.marks = dict(contents.marks)

    @property
    def parts(self) -> set[Part]:
        """The parts of all tables."""
        return set().union(*self.contents.parts.values())

    def chunks(
        self, table: Table, start: datetime | None = None, end: datetime | None = None
    ) -> list[int]:
        """List the chunks that overlap ``[start, end)``, oldest first."""
        return sorted(
            chunk
            for table_name, chunk in self.contents.parts
            if table_name == table.name
            if start is None or chunk + table.chunk.total_seconds() > start.timestamp()
            if end is None or chunk < end.timestamp()
        )

    def parts_in(self, table: Table, chunks: Iterable[int]) -> set[Part]:
        """Return the parts in the given chunks."""
        return set().union(
            *(self.contents.parts.get((table.name, chunk), ()) for chunk in chunks)
        )

    def read(
        self, table: Table, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows in the time range ``[start, end)``, pruning other chunks before listing."""
        df = self.read_chunks(table, self.chunks(table, start, end))
        return df.where(in_range(table.time_column, start, end)) if start or end else df

    def read_chunks(self, table: Table, chunks: Iterable[int]) -> DataFrame:
        """Read the rows in the given chunks."""
        return self.read_parts(table, self.parts_in(table, chunks))

    def read_parts(self, table: Table, parts: Iterable[Part]) -> DataFrame:
        """Read the rows in the given parts."""
        return self._scan(table, parts).drop("chunk")

    def read_partitioned(self, table: Table) -> DataFrame:
        """Read all rows, including the ``chunk`` column that Spark uses for partition pruning."""
        return self._scan(table, self.parts_in(table, self.chunks(table)))

    def _scan(self, table: Table, parts: Iterable[Part]) -> DataFrame:
        schema = f"{table.ddl}, write string, chunk bigint"
        paths = [self.folder.path(part.path) for part in sorted(parts)]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0).drop("write")
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.path(table.name)
        )
        return reader.parquet(*paths).drop("write")


class Transaction(Snapshot):
    """Changes to any number of tables, committed atomically. A transaction reads its own writes.

    Different tables may be modified from different threads.
    """

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base.folder, base.contents)
        self.base = base
        self.written: dict[UniqueFolder, set[Part]] = {}
        self._dropped: set[Part] = set()
        self._rewritten: list[tuple[Table, set[int]]] = []
        self._editing = threading.Lock()

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist. Raise ``ValueError`` on a schema mismatch."""
        stored_ddl = self.schemas.setdefault(table.name, table.ddl)
        if stored_ddl != table.ddl:
            raise ValueError(f"{table.name} is stored with other columns: {stored_ddl}")

    def append(
        self,
        table: Table,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        count: int = 0,
    ) -> set[Part]:
        """Append rows to a table and return the new parts.

        Rebalancing writes a small chunk as one file and splits a large one across tasks. Files are
        sorted by sensor, so a lookup skips most row groups. ``transform`` is applied last, in the
        write tasks.

        Rebalancing cannot split the output of one map task, which in a backfill covers whole
        chunks. If the rows are cheap to read twice, pass their approximate ``count`` so that large
        inputs are range partitioned instead.
        """
        self.create(table)
        folder = UniqueFolder(self.spark, self.folder.path(table.name), prefix="write=")
        parts = self.written.setdefault(folder, set())
        rows = table.conform(rows).select("*", table.chunk_of_row())
        if table.time_column:
            sort_keys = [
                name
                for name in ("sensor_id", table.time_column)
                if name in table.columns
            ]
            if (
                num_tasks := count // ROWS_PER_WRITER
            ) > self.spark.sparkContext.defaultParallelism:
                rows = rows.repartitionByRange(num_tasks, "chunk", *sort_keys)
            else:
                rows = rows.hint("rebalance", "chunk")
            rows = rows.sortWithinPartitions("chunk", *sort_keys)
        (transform(rows) if transform else rows).write.partitionBy("chunk").parquet(
            folder.location
        )
        chunks = (int(name.removeprefix("chunk=")) for name in folder.names())
        parts.update(Part(table.name, chunk, folder.name) for chunk in chunks)
        with self._editing:
            self.contents = self.contents.after(self.contents.version, added=parts)
        return parts

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        chunks: Iterable[int] | None = None,
        count: int = 0,
    ) -> set[Part]:
        """Overwrite the given chunks and any others present in ``rows``.

        If ``chunks`` is ``None``, overwrite the whole table.
        """
        replaced_chunks = set(self.chunks(table) if chunks is None else chunks)
        parts = self.append(table, rows, count=count)
        replaced_chunks |= {part.chunk for part in parts}
        self.drop(self.parts_in(table, replaced_chunks) - parts)
        self._rewritten.append((table, replaced_chunks))
        return parts

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> set[Part]:
        """Rewrite the chunks affected by ``rows`` in one pass, as ``merge_fn(existing, rows)``.

        If the table is empty, the rows are written directly. Returns the new parts.
        """
        if not self.chunks(table):
            return self.replace(table, rows)
        if table.time_column is None:
            return self.replace(table, merge_fn(self.read(table), table.conform(rows)))
        with cached(table.conform(rows)) as updates_df:
            chunks = table.chunks_of(updates_df)
            return self.replace(
                table, merge_fn(self.read_chunks(table, chunks), updates_df), chunks
            )

    def upsert(self, table: Table, rows: DataFrame) -> set[Part]:
        """Insert rows, replacing existing rows that have the same key."""

        def merge_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, list(table.key), "anti").unionByName(
                updates_df
            )

        return self.merge(table, rows, merge_by_key)

    def drop(self, parts: set[Part]) -> None:
        """Remove parts from their tables. This is a metadata-only operation."""
        with self._editing:
            self._dropped |= parts
            self.contents = self.contents.after(self.contents.version, dropped=parts)

    def commit_after(self, latest: Snapshot) -> dict[str, Any]:
        """Build the commit that follows ``latest``, raising if a concurrent change conflicts."""
        base = self.base
        added = set().union(*self.written.values())
        new_marks = {
            name: mark
            for name, mark in self.marks.items()
            if mark != base.marks.get(name)
        }
        if any(latest.marks.get(name) != base.marks.get(name) for name in new_marks):
            raise ConcurrentModificationError(
                f"another job has moved one of {sorted(new_marks)}"
            )
        if any(
            latest.parts_in(*entry) != base.parts_in(*entry)
            for entry in self._rewritten
        ) or any(
            part not in latest.contents.parts.get(part[:2], ())
            for part in self._dropped - added
        ):
            raise ConcurrentModificationError("another job has changed the same chunks")
        return {
            "schemas": dict(self.schemas.items() - latest.schemas.items()),
            "marks": new_marks,
            "added": sorted(added - self._dropped),
            "dropped": sorted(self._dropped - added),
        }


class Store:
    """A set of tables under one location.

    Any number of applications may read concurrently. Writing from multiple applications requires a
    file system on which rename never overwrites a file, such as HDFS; otherwise all writers must
    run in the same application.
    """

    # Listeners called with the store's folder whenever this application commits to any store.
    followers: ClassVar[dict[object, Callable[[Folder], None]]] = {}
    _publishing = threading.Lock()

    def __init__(self, spark: SparkSession, location: str) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.folder = Folder(spark, location)
        self._contents = Contents()
        self._written: dict[UniqueFolder, set[Part]] = {}
        self._unused_since: dict[Part, float] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store that is deleted when the Spark application exits."""
        return cls(spark, create_scratch_folder(spark).location)

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Store:
        """Open an existing store. A mistyped ``location`` raises instead of creating a new one."""
        store = cls(spark, location)
        if not store.folder.exists(MANIFESTS):
            raise FileNotFoundError(f"there is no store at {location}")
        return store

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed state."""
        self._contents = contents = catch_up(self.folder, self._contents)
        return Snapshot(self.folder, contents)

    def read(
        self, table: Table, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows in the time range ``[start, end)`` from the latest snapshot."""
        return self.snapshot().read(table, start, end)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the ``with`` block exits without an error."""
        txn = Transaction(self.snapshot())
        try:
            yield txn
            self._publish(txn)
        finally:
            with self._publishing:
                self._written |= {
                    folder: set(parts) for folder, parts in txn.written.items()
                }

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows`` in a single transaction."""
        with self.change() as txn:
            txn.replace(table, rows)

    def reclaim(self, grace: timedelta = timedelta(0)) -> None:
        """Delete folders written by this run that have been unreferenced for at least ``grace``.

        The grace period lets running queries finish. Folders from earlier runs are never deleted;
        see :meth:`unused_folders`.
        """
        with self._publishing:
            active_parts = self.snapshot().parts
            now = time.monotonic()
            for folder, parts in list(self._written.items()):
                for part in parts - active_parts:
                    if (
                        now - self._unused_since.setdefault(part, now)
                        >= grace.total_seconds()
                    ):
                        folder.remove(f"chunk={part.chunk}")
                        parts.remove(part)
                        del self._unused_since[part]
                if not parts:
                    folder.remove()
                    del self._written[folder]

    def unused_folders(self) -> list[str]:
        """List folders that the latest snapshot does not reference, for external cleanup.

        The list includes in-progress writes, so act on it only when no jobs are running.
        """
        snapshot = self.snapshot()
        all_paths = {
            f"{table}/{write_dir}/{chunk_dir}"
            for table in snapshot.schemas
            for write_dir in self.folder.names(table)
            for chunk_dir in self.folder.names(table, write_dir)
        }
        return sorted(
            map(self.folder.path, all_paths - {part.path for part in snapshot.parts})
        )

    def _publish(self, txn: Transaction) -> None:
        with self._publishing:
            while True:
                latest = self.snapshot()
                commit = txn.commit_after(latest)
                if not any(commit.values()) or try_commit(
                    self.folder, latest.contents, commit
                ):
                    break
        for listener in list(self.followers.values()):
            listener(self.folder)
