"""An append-only Parquet table with idempotent writes."""

import posixpath
import uuid
from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.filesystem import FileSystem, escape_glob
from swipewatch.operators.frames import conform_to_schema, create_empty_df
from swipewatch.schemas import Columns, SchemaError, ddl

_SCHEMA_PATH = "_columns"
_STAGED_WRITES = "_writes"
_MERGE_PREFIX = "write_id=merged-"
_REPLACED = "_replaced"


class AppendTable:
    """Append-only table, created if missing. Each append adds a ``write_id=<id>`` folder to the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partitions: Columns | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.partitions = partitions or {}
        self._files = FileSystem(spark, path)
        self._every_partition = "*=*/" * len(self.partitions)
        self._replaced_by = lru_cache(maxsize=4096)(self._read_replaced)
        stored_ddl = self._files.keep_text(f"{path}/{_SCHEMA_PATH}", ddl(columns))
        if stored_ddl != ddl(columns):
            raise SchemaError(f"{path} was created with other columns: {stored_ddl}")

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return FileSystem(spark, path).exists(f"{path}/{_SCHEMA_PATH}")

    def append(self, df: DataFrame, write_id: str) -> None:
        """Append the rows, matching columns by name, unless this ``write_id`` has already been committed.

        Partitioned writes go to a staging folder and are then moved into their partitions. Readers skip the write
        until every partition has been moved, and retrying an interrupted append moves the remaining ones.
        """
        write_folder = f"write_id={write_id}"
        write_path = (
            f"{self.path}/{_STAGED_WRITES}/{write_folder}"
            if self.partitions
            else f"{self.path}/{write_folder}"
        )
        if not self._files.exists(write_path) and not self.has(write_id):
            with self._files.atomic(
                write_path, discardable=bool(self.partitions)
            ) as temp_path:
                self._write(df, temp_path)
        if self.partitions:
            for partition in self._files.find(write_path, self._every_partition):
                self._files.move_out(
                    write_path, partition, f"{self.path}/{partition}/{write_folder}"
                )
            self._files.discard_if_own(write_path)

    def has(self, write_id: str) -> bool:
        """Return whether the table contains rows from ``write_id``, including rows that have been compacted."""
        write_folder = f"write_id={write_id}"
        if self._files.find(
            self.path, self._every_partition + escape_glob(write_folder)
        ):
            return True
        compacted_folders = self._files.find(
            self.path, f"{self._every_partition}{_MERGE_PREFIX}*"
        )
        return any(
            write_folder in self._replaced_by(folder) for folder in compacted_folders
        )

    def read(self) -> DataFrame:
        """Read a snapshot of committed appends, with partition columns and ``write_id``. Later appends are excluded."""
        return self._read_folders(self._live_folders(self._every_partition))

    def stream(self, files_per_trigger: int | None = None) -> DataFrame:
        """Stream rows as appends are committed. Compacted files are skipped because they contain no new rows."""
        reader = self.spark.readStream.schema(ddl(self.columns)).option(
            "recursiveFileLookup", True
        )
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(self.path).filter(
            ~F.col("_metadata.file_path").contains(f"/{_MERGE_PREFIX}")
        )

    def merge(
        self, partition: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact all appends in ``partition`` (a relative path) into one folder, applying ``transform`` to the rows.

        A single rename commits the compacted data together with a manifest of replaced folders, which readers skip.
        Replaced folders are deleted only if this instance wrote them; for those of other runs see ``replaced_folders``.
        """
        live_folders = self._live_folders(f"{partition}/")
        replaced = {
            name
            for folder in live_folders
            for name in (posixpath.basename(folder), *self._replaced_by(folder))
        }
        with self._files.atomic(
            f"{self.path}/{partition}/{_MERGE_PREFIX}{uuid.uuid4().hex}", True
        ) as temp_path:
            transform(
                self._read_folders(live_folders).select(*self.columns)
            ).write.parquet(temp_path)
            self._files.keep_text(
                f"{temp_path}/{_REPLACED}", "\n".join(sorted(replaced))
            )
        for folder in live_folders:
            self._files.discard_if_own(f"{self.path}/{folder}")

    def replaced_folders(self) -> list[str]:
        """List the folders written by other runs that compaction has made obsolete. They are safe to delete."""
        folders = self._files.find(self.path, f"{self._every_partition}write_id=*")
        return [
            f"{self.path}/{folder}"
            for folder in sorted(self._replaced_among(folders).intersection(folders))
        ]

    def _write(self, df: DataFrame, folder: str) -> None:
        conform_to_schema(df, {**self.columns, **self.partitions}).write.partitionBy(
            *self.partitions
        ).parquet(folder)

    def _live_folders(self, partitions: str) -> list[str]:
        """List the relative paths of committed, non-replaced folders in the partitions matching a glob pattern.

        List twice to avoid partial reads: an append in the first listing with nothing left staged is complete in the second.
        """
        pattern = f"{partitions}write_id=*"
        if not self.partitions:
            return self._files.find(self.path, pattern)
        started = set(map(posixpath.basename, self._files.find(self.path, pattern)))
        staged = self._files.find(f"{self.path}/{_STAGED_WRITES}", "write_id=*/*=*")
        committed = started - set(map(posixpath.dirname, staged))
        folders = self._files.find(self.path, pattern)
        committed_folders = [
            folder
            for folder in folders
            if posixpath.basename(folder) in committed or _MERGE_PREFIX in folder
        ]
        return sorted(set(committed_folders) - self._replaced_among(folders))

    def _replaced_among(self, folders: Sequence[str]) -> set[str]:
        return {
            f"{posixpath.dirname(folder)}/{name}"
            for folder in folders
            for name in self._replaced_by(folder)
        }

    def _read_replaced(self, folder: str) -> frozenset[str]:
        """Read the names of the sibling folders that ``folder`` replaces from its compaction manifest, if any."""
        if _MERGE_PREFIX not in folder:
            return frozenset()
        return frozenset(
            self._files.read_bytes(f"{self.path}/{folder}/{_REPLACED}")
            .decode()
            .splitlines()
        )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = {**self.columns, **self.partitions, "write_id": "string"}
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(ddl(schema)).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
