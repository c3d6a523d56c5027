"""Base class for streaming jobs that apply exactly-once updates to a table store."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refrain.plans.materialize import Measured, measure, temporary_scratch
from refrain.session import settings
from refrain.sources.store import Combine, TableStore


class StreamJob(ABC):
    """A job that maintains tables under ``folder`` and resumes from its checkpoint when restarted there.

    Each micro-batch commits all its changes using its batch ID as the store version. On restart, Spark
    replays the last batch, and the store version shows whether it has already been applied. No watermarks
    are used, so late rows are never dropped.
    """

    output_mode = "append"
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.store = TableStore(spark, f"{folder}/tables")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the store's tables for one micro-batch. Called inside a transaction."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result. At least one batch must have been applied."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that processes the available data and stops, or triggers every ``interval`` if given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self._apply_once)
        )
        # A query copies the session config at startup; the shuffle partition count sets its state partition count.
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with settings(self.spark, partition_conf):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def append_measured(
        self, table_name: str, df: DataFrame, combine: Combine
    ) -> Measured:
        """Append ``df`` to a table, measuring its size during the write for joins against the existing rows."""
        return measure(
            df,
            save=lambda observed_df: self.store.append(
                table_name, observed_df, combine
            ),
        )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.store.version:
            raise RuntimeError(
                f"The tables in {self.folder} are ahead of the stream's recorded progress"
            )
        if batch_id == self.store.version:
            # The batch is already committed to the tables, but Spark only saves its state once it is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_scratch(self.spark), self.store.transaction(batch_id):
            self.apply(batch_df)
