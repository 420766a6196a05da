"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextvars import copy_context
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.functions.sql import columns
from marquee.session import default_settings
from marquee.sources.scratch import materialize, scratch_scope

TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"

# Keep batches small: tasks allocate arrays many times the size of their input text.
_BATCH_BYTES = 2**21
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

TextBatches = Iterator[tuple[pa.Array, pa.Array]]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def checkpoint_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build_df`` and delete its intermediate checkpoints."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(checkpoint, build_df())


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a file-backed table if it has so few row groups that most cores would be idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if len(rows.inputFiles()) >= cores:
        return rows
    nonempty_partitions = rows.select(spark_partition_id()).distinct().count()
    return rows.repartition(cores) if 2 * nonempty_partitions < cores else rows


def cache_per_worker[Source, Built](
    spark: SparkSession, build: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Return a getter for use in tasks that computes ``build(source)`` once per Python worker.

    The source is broadcast, so the caller must ensure that it is small.
    """
    broadcast = spark.sparkContext.broadcast({"source": cloudpickle.dumps(source)})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cloudpickle.loads(cache["source"]))
        return cache["built"]

    return get_or_build


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"{prefix}_{suffix}") not in existing
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row, and add or replace a column for each of its fields."""
    name = unique_column_name(rows, "result")
    struct_df = rows.withColumn(name, explode(array(struct_col)))
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def with_text_fields(
    rows: DataFrame,
    batch_fn: Callable[[pa.Array], dict],
    ddl: str,
    text_expr: str = TEXT_EXPR,
) -> DataFrame:
    """Add the columns declared in ``ddl``, computed by ``batch_fn`` for each batch of texts.

    ``batch_fn`` returns a dict keyed by column name. Only the text is sent to Python, where it is
    processed in size-bounded batches. No shuffle is needed.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in batch_slices(texts):
                yield pa.RecordBatch.from_pydict(
                    batch_fn(texts[span]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on an output field does not duplicate it.
    udf = arrow_udf(compute_fields, schema).asNondeterministic()
    name = unique_column_name(rows, "result")
    struct_df = rows.withColumn(name, udf(expr(text_expr)))
    return struct_df.withColumns(
        {field: col(name)[field] for field in schema.names}
    ).drop(name)


def map_text_partitions(
    docs: DataFrame, partition_fn: Callable[[TextBatches], Iterable[dict]], ddl: str
) -> DataFrame:
    """Map each partition's (ids, texts) batches to dicts of columns using ``partition_fn``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span] for batch in batches for span in batch_slices(batch["text"])
        )
        for result in partition_fn(
            (chunk["doc_id"], chunk["text"]) for chunk in chunks
        ):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT_EXPR} AS text")
    return texts.mapInArrow(map_partition, ddl)


def batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of whole texts, each covering a few megabytes plus at most one longer text."""
    return batch_slices_by_size(pc.binary_length(texts).to_numpy().astype(np.int64))


def batch_slices_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Like :func:`batch_slices`, but given the size of each item in bytes."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // _BATCH_BYTES, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(sizes)])


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any doc_id is duplicated, reading only that column."""
    return docs.selectExpr("count(doc_id) > count(DISTINCT doc_id)").first()[0]


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one (doc_id, text) row per non-null id, keeping ``max(text)`` among duplicates.

    The ids are counted first, so that texts are shuffled only if there are duplicates.
    """
    texts = docs.where("doc_id IS NOT NULL").selectExpr(
        "doc_id", "CAST(text AS STRING) AS text"
    )
    if not has_duplicate_ids(texts):
        return texts
    return checkpoint(texts.groupBy("doc_id").agg(*columns(text="max(text)")))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must be unique on doc_id, replacing same-named columns."""
    result_cols = [name for name in results.columns if name != "doc_id"]
    left_df = docs.drop(*result_cols)
    join_key = unique_column_name(docs, "key")
    right_df = results.withColumnRenamed("doc_id", join_key)
    return left_df.join(right_df, col("doc_id") == col(join_key), "left").drop(join_key)
