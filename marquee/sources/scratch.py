"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.sources.files import HadoopFileSystem

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_dir()


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="marquee-")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the current scope's scratch directory, falling back to the application's."""
    return (
        _SCOPE.get()
        or f"{get_checkpoint_dir(spark)}/marquee-{spark.sparkContext.applicationId}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new directory that is deleted on exit.

    DataFrames materialized inside the block cannot be read after it exits.
    """
    parent_dir = get_scratch_dir(spark)
    scope_dir = HadoopFileSystem(spark, parent_dir).new_folder(parent_dir)
    token = _SCOPE.set(scope_dir.path)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        scope_dir.remove()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once, write it to the scratch directory and read it back.

    This truncates lineage like a checkpoint. Parquet also enables column pruning downstream and
    gives Spark accurate size statistics: the result is broadcast if it is under the session's
    threshold, and otherwise shuffled, with skewed partitions split at run time.
    The result is bound to ``target_session``, which defaults to the session of ``df``.
    """
    spark = target_session or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small literal DataFrame of job metadata whose size is known at planning time."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
