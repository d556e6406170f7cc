"""Versioned tables that support overwrites and upserts. Each write creates a new numbered directory."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipewatch.filesystem import FileSystem
from swipewatch.operators.frames import conform_to_schema, create_empty_df
from swipewatch.operators.lookup import build_pushdown_filter, look_up
from swipewatch.schemas import Columns, ddl

COMPACT_AFTER_UPSERTS = 16

_PART = "part"
# Listed in the order they are written within a single version.
_KINDS = ("changes", "merged", "full")


class VersionStore:
    """Numbered version directories under ``path``, each committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._files = FileSystem(spark, path)

    def numbers(self, before: int | None = None) -> list[int]:
        versions = sorted(int(name) for name in self._files.names(self._path))
        return [version for version in versions if before is None or version < before]

    def folder(self, version: int) -> str:
        return f"{self._path}/{version:010d}"

    def commit(self, version: int) -> AbstractContextManager[str]:
        """Return a context manager that yields a staging directory and commits it as ``version`` on success."""
        return self._files.atomic(self.folder(version), discardable=True)

    def discard(self, version: int) -> None:
        """Delete a superseded version if this instance wrote it. Versions from other runs are retained."""
        self._files.discard_if_own(self.folder(version))

    def discard_own(self, before: int) -> None:
        for version in self.numbers(before):
            self.discard(version)


class _Layer(NamedTuple):
    """One partition's data at ``path`` in a version's ``folder``, covering its versions from ``since`` onward."""

    folder: str
    path: str
    since: int


class VersionedTable:
    """A single-writer, merge-on-read Parquet table stored as its latest snapshot plus subsequent changes.

    A write is skipped if its version already exists, and ``read(before=version)`` returns the state before
    that write. Together these make micro-batch retries idempotent.

    ``part`` is an integer partition expression whose value must never change for a key. Each partition has its own
    directory, is sorted by ``order``, and is read and compacted only if a micro-batch touches it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: Sequence[str] = (),
        part: Column | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._key = key
        self._part = part
        self._order = order or key
        self._stored_columns = {**columns, "_version": "bigint", "_removed": "boolean"}
        self._files = FileSystem(spark, path)
        self._changes, self._merged, self._full = (
            VersionStore(spark, f"{path}/{kind}") for kind in _KINDS
        )
        self._layers_in = lru_cache(maxsize=4096)(self._list_layers)

    def next_version(self) -> int:
        return (
            max(
                self._full.numbers() + self._merged.numbers() + self._changes.numbers(),
                default=-1,
            )
            + 1
        )

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partition_filter: Callable[[int], bool] = lambda part: True,
    ) -> DataFrame:
        """Read the current rows of the matching partitions. ``only`` filters keys before the deduplication shuffle."""
        selected_layers = [
            layers
            for part, layers in self._live_layers(before).items()
            if partition_filter(part)
        ]
        if not selected_layers:
            return create_empty_df(self.spark, self.columns)
        rows = only(
            self._read_layers([layer for layers in selected_layers for layer in layers])
        )
        if self._key and any(len(layers) > 1 for layers in selected_layers):
            rows = self._newest(rows)
        return rows.filter(~F.col("_removed")).drop("_version", "_removed")

    def read_keys(self, df: DataFrame, before: int) -> DataFrame:
        """Read the rows whose key is in ``df``. Other partitions are pruned, and small key sets avoid a shuffle."""
        keys = df.select(*self._key).distinct()
        partitions = (
            {0}
            if self._part is None
            else {part for (part,) in df.select(self._part).distinct().collect()}
        )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return look_up(
                rows.filter(build_pushdown_filter(keys, self._key[0])),
                keys,
                self._key,
                ["_version"],
                "inner",
            )

        return self.read(before, filter_by_keys, partitions.__contains__)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``. The previous version is retained for readers and retries."""
        self._write(self._full, rows, version)
        self._discard_superseded(version)

    def add(self, rows: DataFrame, version: int) -> None:
        """Append rows to a table that has no key."""
        self._write(self._changes, rows, version)

    def upsert(
        self, rows: DataFrame, version: int, remove_if: Column | None = None
    ) -> None:
        """Upsert one row per key. A row matching ``remove_if`` deletes its key instead."""
        self._write(self._changes, rows, version, remove_if)
        to_compact = {
            part: layers
            for part, layers in self._live_layers().items()
            if len(layers) > COMPACT_AFTER_UPSERTS
        }
        if to_compact:
            self._merge(to_compact, version)
        self._discard_superseded(version)

    def _merge(self, to_compact: dict[int, list[_Layer]], version: int) -> None:
        """Compact the newest layers of the given partitions. Tombstones are dropped only if no older layer remains."""
        selected_layers = {
            part: self._worth_merging(layers) for part, layers in to_compact.items()
        }
        fully_compacted = [
            part for part in to_compact if selected_layers[part] == to_compact[part]
        ]
        rows = self._newest(
            self._read_layers(
                [layer for layers in selected_layers.values() for layer in layers]
            )
        )
        is_purgeable = F.col("_removed") & (
            F.lit(0) if self._part is None else self._part
        ).isin(fully_compacted)
        with self._merged.commit(version) as staging_dir:
            self._save(rows.filter(~is_purgeable), staging_dir)
            for part, layers in selected_layers.items():
                self._files.keep_text(
                    f"{self._path_of(part, staging_dir)}/_since", str(layers[0].since)
                )

    def _worth_merging(self, layers: list[_Layer]) -> list[_Layer]:
        """Select the layers to compact.

        Old layers larger than all newer ones combined are skipped to limit write amplification.
        """
        sizes = [self._files.size(layer.path) for layer in layers]
        num_skipped = 0
        while num_skipped < len(layers) - 2 and sizes[num_skipped] > sum(
            sizes[num_skipped + 1 :]
        ):
            num_skipped += 1
        return layers[num_skipped:]

    def _live_layers(self, before: int | None = None) -> dict[int, list[_Layer]]:
        """Return the active layers of each partition, oldest first."""
        stores = (self._changes, self._merged, self._full)
        active_layers = defaultdict(list)
        for version, kind in sorted(
            (version, kind)
            for kind in range(3)
            for version in stores[kind].numbers(before)
        ):
            if stores[kind] is self._full:
                active_layers.clear()
            for part, added in self._layers_in(stores[kind], version).items():
                active_layers[part] = [
                    *(
                        layer
                        for layer in active_layers[part]
                        if layer.since < added.since
                    ),
                    added,
                ]
        return active_layers

    def _list_layers(self, store: VersionStore, version: int) -> dict[int, _Layer]:
        folder, layers = store.folder(version), {}
        names = ["0"] if self._part is None else self._files.names(folder)
        for part in (int(name.removeprefix(f"{_PART}=")) for name in names):
            path = self._path_of(part, folder)
            since = (
                int(self._files.read_bytes(f"{path}/_since"))
                if store is self._merged
                else version
            )
            layers[part] = _Layer(folder, path, since)
        return layers

    def _path_of(self, part: int, folder: str) -> str:
        return folder if self._part is None else f"{folder}/{_PART}={part}"

    def _discard_superseded(self, version: int) -> None:
        """Delete versions that are no longer needed to read the table or to retry ``version``."""
        retained_dirs = {
            layer.folder
            for layers in self._live_layers(version).values()
            for layer in layers
        }
        retained_dirs.update(
            map(self._full.folder, self._full.numbers(before=version)[-1:])
        )
        for store in self._changes, self._merged, self._full:
            for old_version in store.numbers(before=version):
                if store.folder(old_version) not in retained_dirs:
                    store.discard(old_version)

    def _read_layers(self, layers: Sequence[_Layer]) -> DataFrame:
        return self.spark.read.schema(ddl(self._stored_columns)).parquet(
            *(layer.path for layer in layers)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(F.desc("_version"))
        )
        return (
            rows.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

    def _write(
        self,
        store: VersionStore,
        rows: DataFrame,
        version: int,
        remove_if: Column | None = None,
    ) -> None:
        metadata_columns = {
            "_version": F.lit(version),
            "_removed": F.lit(False) if remove_if is None else remove_if,
        }
        if version not in store.numbers():
            with store.commit(version) as staging_dir:
                self._save(
                    conform_to_schema(
                        rows.withColumns(metadata_columns), self._stored_columns
                    ),
                    staging_dir,
                )

    def _save(self, rows: DataFrame, folder: str) -> None:
        if self._part is None:
            rows.write.parquet(folder)
        else:
            partitioned_df = rows.withColumn(_PART, self._part).repartitionByRange(
                _PART, *self._order
            )
            partitioned_df.sortWithinPartitions(_PART, *self._order).write.partitionBy(
                _PART
            ).parquet(folder)
