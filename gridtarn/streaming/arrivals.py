"""Shared streaming helpers for reading an input directory and applying each micro-batch exactly once.

These streams do not use watermarks, because reports can arrive months late and must never be dropped.
Long-lived state is stored in month-partitioned tables or in RocksDB, never on the heap.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtarn.functions.epochs import month_keys
from gridtarn.session import fork_session
from gridtarn.sources.storage import without_globs

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, batch size and trigger settings for a streaming query.

    Without a trigger ``interval``, such as ``"1 minute"``, the query processes all available data and stops.
    Restarting it with the same ``checkpoint`` resumes where it left off.

    A stateful query partitions its state across ``state_stores`` stores, by default one per shuffle partition
    of the session. Every store is committed on every batch, and their number is fixed on the first run.
    """

    checkpoint: str
    files_per_batch: int = 1_000
    interval: str | None = None
    state_stores: int | None = None

    def with_state_on_disk(self, spark: SparkSession) -> SparkSession:
        """Return a forked session that uses the RocksDB state store."""
        shuffle_conf = (
            {}
            if self.state_stores is None
            else {"spark.sql.shuffle.partitions": str(self.state_stores)}
        )
        return fork_session(spark, {**_ROCKSDB_STATE_SETTINGS, **shuffle_conf})

    def read(self, spark: SparkSession, inbox: str, schema: str) -> DataFrame:
        """Stream the Parquet files under ``inbox``, recursively. Files must be added atomically."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
            "pathGlobFilter": "*.parquet",
            # By default Spark ignores files a week older than the newest one, which would skip late-arriving dumps.
            "maxFileAge": "36500d",
        }
        return (
            spark.readStream.schema(schema)
            .options(**options)
            .parquet(without_globs(inbox))
        )

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, passing ``batch_handler`` each micro-batch and a change ID that is stable across retries."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_handler(batch_df, f"stream-{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def collect_months(epoch: str | Column, unit: str) -> Column:
    """Aggregate an epoch column's distinct months into a comma-separated list for ``month_partition_filter``."""
    return F.concat_ws(
        ",",
        F.collect_set(_encode_year_month(**month_keys(epoch, unit))).cast(
            "array<string>"
        ),
    )


def month_partition_filter(*month_lists: str) -> Column:
    """Build a partition pruning filter for the months returned by ``collect_months``."""
    year_months = {
        int(year_month)
        for months in month_lists
        for year_month in months.split(",")
        if year_month
    }
    return _encode_year_month(F.col("year"), F.col("month")).isin(sorted(year_months))


def _encode_year_month(year: Column, month: Column) -> Column:
    return F.coalesce(year * 100 + month, F.lit(0))
