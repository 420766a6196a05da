"""Run a streaming query against the warehouse until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from marquee.session import default_settings
from marquee.sources.scratch import materialize, scratch_scope
from marquee.sources.warehouse import Warehouse

# State grows with the number of keys, so use RocksDB to keep it on disk instead of the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Process all data that has arrived since the last call in micro-batches, blocking until done.

    ``process_batch`` receives each batch and its id. For an aggregated stream, a batch contains the
    updated groups. After an interruption, Spark replays the last batch from its checkpoint, so
    ``process_batch`` must be idempotent. Intermediate results are deleted after each batch.
    """
    spark = warehouse.spark

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(materialize(batch_df, spark), batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(availableNow=True)
        .foreachBatch(materialize_and_process)
    )
    # A streaming query copies the session configuration when it starts.
    with default_settings(spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.start()
    query.awaitTermination()
