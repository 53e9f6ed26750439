"""Run streaming queries with exactly-once table writes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from threatsift.session import cached, default_settings
from threatsift.sources.tables import TransactionId

BatchHandler = Callable[[DataFrame, TransactionId], object]

# Unbounded state outgrows executor memory, so store it on local disk with RocksDB. Changelog
# checkpointing writes only each micro-batch's state changes to the checkpoint.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Start streaming queries with a given checkpoint location and trigger.

    By default a query processes all available data and stops; restarting it with the same
    `checkpoint` resumes from there. `trigger={"processingTime": "1 minute"}` keeps it running.
    """

    checkpoint: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls `handler` on each micro-batch.

        After a crash, Spark retries the last micro-batch. The retry has the same transaction ID,
        so tables that have already committed it skip the write.
        """
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: handler(
                    batch_df, (self.checkpoint, batch_id)
                )
            )
            .option("checkpointLocation", self.checkpoint)
            .trigger(**self.trigger)
            .start()
        )

    def follow(self, aggregated_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Run a streaming aggregation, calling `handler` on the groups updated in each micro-batch."""

        def materialize_and_handle(
            updated_df: DataFrame, transaction_id: TransactionId
        ) -> None:
            with cached(updated_df):
                # Spark commits state only if all rows are computed. Force evaluation with a noop
                # write, since a table that has already committed this transaction would skip it.
                updated_df.write.format("noop").mode("append").save()
                handler(updated_df, transaction_id)

        with default_settings(aggregated_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
            return self.start(
                aggregated_df, materialize_and_handle, output_mode="update"
            )


def aggregate_with_seen_flag(
    stream_df: DataFrame, keys: Sequence[Column | str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream by key, flagging groups from earlier micro-batches as `seen_before`.

    Filtering out the flagged groups deduplicates by key. Unlike streaming `dropDuplicates`, this
    partially aggregates the duplicates of a hot key before the shuffle.
    """
    # In a streaming query, current_timestamp() is constant within each micro-batch.
    timestamped_df = stream_df.withColumn("micro_batch", current_timestamp())
    seen_before = F.min("micro_batch") != F.max("micro_batch")
    return timestamped_df.groupBy(*keys).agg(
        *agg_exprs, seen_before.alias("seen_before")
    )
