"""Helpers for starting streaming queries and merging micro-batches into tables exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightmill import storage
from flightmill.execution import persisted
from flightmill.session import overridden
from flightmill.sinks.folder import Partitions, in_partitions, get_partition_values
from flightmill.sinks.warehouse import Table

# Late data is never dropped, so no watermark bounds the state. Keep it on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
AffectedPartitionsFn = Callable[[DataFrame, Partitions], Partitions]


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and state settings for a streaming query.

    Without a trigger ``interval``, such as "1 minute", the query processes the available data and
    stops. Restarting with the same ``checkpoint_dir`` resumes from the checkpoint. The checkpoint
    is tied to its target table, so a new checkpoint directory requires a new table.

    ``state_partitions`` defaults to the session's shuffle partition count. It cannot be changed
    after the first run, so choose it based on the eventual state size.
    """

    checkpoint_dir: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query from a writer whose sink is already configured."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # The query copies the session config at startup, so a temporary override is enough.
        with overridden(spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.checkpoint_dir
            )


def start_idempotent_stream(
    updates: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, str], None],
    config: StreamConfig,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch(batch, step)`` for each micro-batch.

    The callback must commit to ``table`` with the given step ID. The table records committed
    steps, so a batch that Spark replays after a restart is not applied twice.
    """
    table.create_if_absent()
    step_prefix = f"{storage.qualify_path(table.spark, config.checkpoint_dir)} batch "

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.last_step(step_prefix) != f"{step_prefix}{batch_id}":
            write_batch(batch, f"{step_prefix}{batch_id}")
        else:
            # A replayed batch must still be fully evaluated so that the state store commits.
            batch.write.format("noop").mode("overwrite").save()

    return config.start(
        table.spark,
        updates.writeStream.outputMode("update").foreachBatch(process_batch),
    )


def start_merge_stream(
    updates: DataFrame,
    table: Table,
    merge: MergeFn,
    config: StreamConfig,
    reach: AffectedPartitionsFn | None = None,
    news: MergeFn | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of ``updates`` into ``table`` by rewriting the affected partitions.

    ``merge(stored, batch)`` returns the new contents of those partitions. If provided,
    ``reach(stored, partitions)`` returns additional partitions the batch can affect, and
    ``news(stored, batch)`` filters the batch to rows that change the table, so that unchanged
    partitions are skipped.
    """
    [partition_col] = table.partition_by

    def merge_batch(batch: DataFrame, step: str) -> None:
        with persisted(batch):
            stored, partitions = table.read(), get_partition_values(
                batch, partition_col
            )
            if news and partitions:
                pruned_df = stored.filter(in_partitions(partition_col, partitions))
                partitions = get_partition_values(news(pruned_df, batch), partition_col)
            if not partitions:
                return
            if reach:
                partitions |= set(reach(stored, partitions))
            is_affected = in_partitions(partition_col, partitions)
            merged_df = merge(stored.filter(is_affected), batch.filter(is_affected))
            table.rewrite(merged_df, partitions, step)

    return start_idempotent_stream(updates, table, merge_batch, config)


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``stored`` with ``batch`` upserted, matching on ``keys`` with null-safe equality."""
    join_condition = [
        F.col(f"stored.{key}").eqNullSafe(F.col(f"batch.{key}")) for key in keys
    ]
    unmatched_df = stored.alias("stored").join(
        batch.alias("batch"), join_condition, "left_anti"
    )
    return unmatched_df.unionByName(batch, allowMissingColumns=True)
