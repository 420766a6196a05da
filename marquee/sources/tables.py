"""Crash-safe Parquet tables that can be overwritten by queries that read from them."""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import desc_nulls_last

from marquee.functions.sql import quoted
from marquee.session import default_settings
from marquee.sources.files import HadoopFileSystem, OwnFolder
from marquee.sources.partitions import (
    Partition,
    collect_partitions,
    partition_predicate,
)
from marquee.sources.schemas import TableSpec, ddl

log = logging.getLogger(__name__)

# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_IN_FOLDER_NAMES = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# File-open overhead dominates writes of many small partitions, so don't coalesce them into one task.
_SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in order, filling missing columns with typed nulls."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                quoted(name)
                if name in input_columns
                else f"CAST(NULL AS {sql_type}) AS {quoted(name)}"
            )
            for name, sql_type in spec.types.items()
        )
    )


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    return conform_to_schema(spark.range(0).filter("false").drop("id"), spec)


class Transaction:
    """An atomic group of partition overwrites, with at most one write per table.

    It is committed once the marker file ``mark`` exists. From then on, opening a table publishes
    that table's pending write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._files = HadoopFileSystem(spark, root)
        self.mark = f"{root}/_commits/{uuid.uuid4().hex}"
        self.drafts: dict[Table, OwnFolder] = {}

    @contextmanager
    def staging(self) -> Iterator[None]:
        """Stage the block's partition overwrites, visible to its own reads. Roll back on error."""
        token = _TRANSACTION.set(self)
        try:
            yield
        except BaseException:
            self._release()
            raise
        finally:
            _TRANSACTION.reset(token)

    def commit(self) -> None:
        """Publish the staged rows to their tables. Safe to retry after a failure."""
        if not self._files.exists(self.mark):
            self._files.write_text(self.mark, "")
        self._release()

    def _release(self) -> None:
        for table, staging_dir in self.drafts.items():
            table.reopen()
            staging_dir.remove()


_TRANSACTION: ContextVar[Transaction | None] = ContextVar("transaction", default=None)


class Table:
    """A directory of plain, Hive-partitioned Parquet files that supports one writer at a time.

    An overwrite first stages its rows under ``_drafts`` and modifies the table only once staging
    is complete. If it is interrupted before then, the table is unchanged; if after, reopening the
    table recovers the write from the staged data. Existing files are only ever replaced through
    Spark's own overwrite modes.

    A table may be backed by a read-only ``snapshot``. Partitions that have not been written yet
    are read from the snapshot, so adopting a large existing table copies no data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        snapshot: Callable[[], DataFrame] | None = None,
    ):
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._spark = spark
        self._snapshot = snapshot
        self._files = HadoopFileSystem(spark, root)
        self._drafts = f"{root}/_drafts/{spec.name}"
        self._publishing = Lock()
        self._may_be_interrupted = True
        self._current: DataFrame | None = None

    def exists(self) -> bool:
        """Return whether the table has been written to. Snapshot data does not count."""
        self._finish_interrupted_write()
        return self._files.exists(self.path)

    def read(self) -> DataFrame:
        """Return the current rows. A missing table reads as empty, and missing columns as null.

        The file listing is cached until the next write. Reopen the table to see writes from
        another process.
        """
        if self._current is None:
            self._current = self._scan()
        return self._current

    def reopen(self) -> None:
        """Invalidate the cached file listing and recover any committed but unpublished write."""
        self._may_be_interrupted, self._current = True, None
        self._finish_interrupted_write()

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files.

        An interrupted append may be partial, so callers must tolerate duplicates on retry.
        """
        self._finish_interrupted_write()
        self._current = None
        self._write(conform_to_schema(df, self.spec), self.path, "append")

    def overwrite(self, df: DataFrame) -> bool:
        """Overwrite the whole table unless ``df`` is empty, and return whether it was overwritten.

        A partitioned table keeps its old files until the new ones are complete.
        """
        staging_dir, columns = self._write_draft(df)
        if self.spec.partition_by:
            populated = self._partitions_in(f"{staging_dir.path}/rows")
            has_rows = bool(populated)
            emptied = self._all_partitions() - populated
        else:
            has_rows = not self._read_draft(staging_dir.path, columns).isEmpty()
            emptied = set()
        if has_rows:
            self._commit(staging_dir, columns, emptied)
            log.info("%s: replaced all rows", self.spec.name)
        staging_dir.remove()
        return has_rows

    def replace_partitions(
        self, df: DataFrame, scope: Iterable[Partition] = ()
    ) -> set[Partition]:
        """Overwrite the partitions present in ``df`` and return all changed partitions.

        Partitions in ``scope`` that receive no rows are truncated. Other partitions are unchanged.
        """
        staging_dir, columns = self._write_draft(df)
        populated = self._partitions_in(f"{staging_dir.path}/rows")
        emptied = set(scope) - populated
        if (populated or emptied) and (transaction := _TRANSACTION.get()):
            self._stage(transaction, staging_dir, columns, populated, emptied)
            return populated | emptied
        if populated or emptied:
            self._commit(staging_dir, columns, emptied)
            log.info(
                "%s: replaced %d partitions", self.spec.name, len(populated | emptied)
            )
        staging_dir.remove()
        return populated | emptied

    def _scan(self) -> DataFrame:
        if not self.exists():
            return (
                self._snapshot()
                if self._snapshot
                else create_empty_df(self._spark, self.spec)
            )
        df = self._spark.read.schema(self.spec.ddl).parquet(self.path)
        if self._snapshot and self.spec.partition_by:
            is_written = partition_predicate(
                self._partitions_in(self.path), self.spec.partition_by
            )
            return self._snapshot().filter(f"NOT {is_written}").unionByName(df)
        return conform_to_schema(df, self.spec)

    def _write_draft(self, df: DataFrame) -> tuple[OwnFolder, list[str]]:
        self._finish_interrupted_write()
        staging_dir = self._files.new_folder(self._drafts)
        return staging_dir, self._write(df, f"{staging_dir.path}/rows", "error")

    def _write(self, df: DataFrame, path: str, mode: str) -> list[str]:
        input_columns = set(df.columns)
        partition_by = self.spec.partition_by
        types = {
            name: sql_type
            for name, sql_type in self.spec.types.items()
            if name in input_columns
        }
        typed_df = df.selectExpr(
            *(f"CAST({quoted(c)} AS {types[c]}) AS {quoted(c)}" for c in types)
        )
        if partition_by:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            with default_settings(self._spark, _SMALL_WRITE_SETTINGS):
                self._writer(typed_df.hint("rebalance", *partition_by)).mode(
                    mode
                ).parquet(path)
        else:
            self._writer(typed_df).mode(mode).parquet(path)
        return list(types)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_by = self.spec.partition_by
        sort_column = self.spec.greatest_first
        sorted_df = (
            df.sortWithinPartitions(*partition_by, desc_nulls_last(sort_column))
            if sort_column
            else df
        )
        return sorted_df.write.partitionBy(*partition_by)

    def _read_draft(self, staging_path: str, columns: list[str]) -> DataFrame:
        schema = ddl({name: self.spec.types[name] for name in columns})
        return self._spark.read.schema(schema).parquet(f"{staging_path}/rows")

    def _stage(
        self,
        transaction: Transaction,
        staging_dir: OwnFolder,
        columns: list[str],
        populated: set[Partition],
        emptied: set[Partition],
    ) -> None:
        if transaction.drafts.setdefault(self, staging_dir) is not staging_dir:
            raise RuntimeError(f"{self.spec.name} is replaced twice in one transaction")
        manifest = {
            "columns": columns,
            "emptied": sorted(emptied),
            "transaction": transaction.mark,
        }
        self._files.write_text(f"{staging_dir.path}/complete", json.dumps(manifest))
        unchanged_df = self.read().filter(
            f"NOT {partition_predicate(populated | emptied, self.spec.partition_by)}"
        )
        staged_df = conform_to_schema(
            self._read_draft(staging_dir.path, columns), self.spec
        )
        self._current = unchanged_df.unionByName(staged_df)

    def _commit(
        self, staging_dir: OwnFolder, columns: list[str], emptied: set[Partition]
    ) -> None:
        manifest = {"columns": columns, "emptied": sorted(emptied)}
        with self._publishing:
            self._may_be_interrupted, self._current = True, None
            self._files.write_text(f"{staging_dir.path}/complete", json.dumps(manifest))
            self._publish(staging_dir.path, **manifest)
            self._may_be_interrupted = False

    def _finish_interrupted_write(self) -> None:
        with self._publishing:
            if not self._may_be_interrupted:
                return
            for manifest_path in self._files.glob(self._drafts, "*/complete"):
                staging_path = (
                    f"{self._drafts}/{manifest_path.removesuffix('/complete')}"
                )
                manifest = json.loads(self._files.read_text(f"{staging_path}/complete"))
                is_committed = self._files.exists(
                    manifest.pop("transaction", staging_path)
                )
                if is_committed and not self._files.exists(f"{staging_path}/published"):
                    self._publish(staging_path, **manifest)
            self._may_be_interrupted = False

    def _publish(self, staging_path: str, columns: list[str], emptied: list) -> None:
        """Publish a fully staged write. Idempotent, and safe to retry after a partial failure."""
        if self._move_what_is_new(f"{staging_path}/rows"):
            writer = self._writer(self._read_draft(staging_path, columns)).mode(
                "overwrite"
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        for partition in emptied:
            empty_df = create_empty_df(self._spark, self.spec).drop(
                *self.spec.partition_by
            )
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self._folder_of(partition)}"
            )
        self._files.write_text(f"{staging_path}/published", "")

    def _move_what_is_new(self, staged_data_path: str) -> bool:
        """Move staged directories that the table lacks, and return whether any others remain."""
        if not self._files.exists(staged_data_path):
            return False
        if not self._files.exists(self.path):
            self._files.move(staged_data_path, self.path)
            return False
        if not self.spec.partition_by:
            return True
        staged = self._partitions_in(staged_data_path)
        existing = self._partitions_in(self.path)
        for partition_dir in map(self._folder_of, staged - existing):
            self._files.move(
                f"{staged_data_path}/{partition_dir}", f"{self.path}/{partition_dir}"
            )
        return bool(staged & existing)

    def _all_partitions(self) -> set[Partition]:
        partition_by = self.spec.partition_by
        snapshot_partitions = (
            collect_partitions(self._snapshot(), partition_by)
            if self._snapshot
            else set()
        )
        return snapshot_partitions | self._partitions_in(self.path)

    def _partitions_in(self, root: str) -> set[Partition]:
        pattern = "/".join(f"{column}=*" for column in self.spec.partition_by)
        return {
            tuple(
                unquote(segment.partition("=")[2])
                for segment in partition_dir.split("/")
            )
            for partition_dir in self._files.glob(root, pattern)
        }

    def _folder_of(self, partition: Partition) -> str:
        escaped_values = (
            _ESCAPED_IN_FOLDER_NAMES.sub(lambda match: f"%{ord(match[0]):02X}", value)
            for value in partition
        )
        return "/".join(
            map("=".join, zip(self.spec.partition_by, escaped_values, strict=True))
        )
