"""Exported tables and a common read interface for exports and stores."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.functions.times import in_range, wall_clock
from gridsentry.schemas import Table
from gridsentry.session import apply_defaults
from gridsentry.sources.commits import MANIFESTS
from gridsentry.sources.files import Folder, UniqueFolder
from gridsentry.sources.landing import read_parquet_stream
from gridsentry.sources.store import Store

_EXTRACT_MARKER = "_extract"


class TableSource(Protocol):
    """Interface for reading tables."""

    def read(
        self, table: Table, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows in the time range ``[start, end)``. Either bound may be omitted."""

    def chunks(self, table: Table) -> list[int]:
        """List the table's non-empty chunks (time partitions), oldest first."""

    def read_chunks(self, table: Table, chunks: Iterable[int]) -> DataFrame:
        """Read the rows in the given chunks."""

    def read_partitioned(self, table: Table) -> DataFrame:
        """Read all rows, including the ``chunk`` partition column."""


@dataclass(frozen=True)
class Export:
    """A folder in which each table is a Parquet file or folder named ``<table>.parquet``.

    If ``received_by`` is set, batch reads exclude rows received after that time.
    """

    spark: SparkSession
    location: str
    received_by: datetime | None = None

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def read(
        self, table: Table, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows in the time range ``[start, end)`` using the table's declared schema."""
        path = f"{self.location}/{table.name}.parquet"
        df = self.spark.read.schema(table.ddl).parquet(path).drop(*table.bookkeeping)
        if self.received_by and "received_at" in table.columns:
            df = df.where(F.col("received_at") <= self.received_by)
        return df.where(in_range(table.time_column, start, end)) if start or end else df

    def chunks(self, table: Table) -> list[int]:
        """List the table's non-empty chunks (time partitions), oldest first."""
        return table.chunks_of(self.read(table))

    def read_chunks(self, table: Table, chunks: Iterable[int]) -> DataFrame:
        """Read the rows in the given chunks, skipping row groups older than the earliest one."""
        chunks = sorted(chunks)
        if not chunks:
            return self.read(table).limit(0)
        return (
            self.read(table)
            .where(f"{table.time_column} >= timestamp_seconds({chunks[0]})")
            .select("*", table.chunk_of_row())
            .where(f"chunk IN ({', '.join(map(str, chunks))})")
            .drop("chunk")
        )

    def read_partitioned(self, table: Table) -> DataFrame:
        """Read all rows and add the derived ``chunk`` column."""
        return self.read(table).select("*", table.chunk_of_row())

    def stream(self, table: Table, *, in_steps: bool = False) -> DataFrame:
        """Read the table's files as a stream using :func:`read_parquet_stream`."""
        # A file stream accepts a single file only as a glob pattern, hence the braces.
        path_glob = f"{self.location}/{{{table.name}.parquet}}"
        return read_parquet_stream(self.spark, table, path_glob, in_steps=in_steps)


def open_tables(spark: SparkSession, location: str) -> TableSource:
    """Return a snapshot of the store at ``location``, or open it as an export if there is none."""
    store = Store(spark, location)
    return (
        store.snapshot() if store.folder.exists(MANIFESTS) else Export(spark, location)
    )


def write_extract(df: DataFrame, target: str) -> None:
    """Write ``df`` to ``target`` as a plain Parquet folder, replacing any previous extract.

    The data is staged in a sibling folder, so a failed write leaves the previous extract intact.
    On success the previous extract is archived as ``<target>.until-<time>``. Raises
    ``FileExistsError`` if ``target`` contains something other than an extract.
    """
    spark = df.sparkSession
    parent_path, _, name = target.rstrip("/").rpartition("/")
    parent = Folder(spark, parent_path or ("/." if target.startswith("/") else "."))
    if (
        parent.exists(name)
        and parent.names(name)
        and not parent.exists(name, _EXTRACT_MARKER)
    ):
        raise FileExistsError(f"{target} holds something other than an extract")
    staging_folder = UniqueFolder(spark, parent.location, prefix=f"_{name}.draft-")
    df.write.parquet(staging_folder.location)
    staging_folder.create_text("", _EXTRACT_MARKER)
    if parent.exists(name):
        parent.rename(name, f"{name}.until-{wall_clock():%Y%m%dT%H%M%S.%f}")
    parent.rename(staging_folder.name, name)
