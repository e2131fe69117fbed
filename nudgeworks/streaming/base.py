"""Shared streaming infrastructure: sources, query lifecycle and exactly-once micro-batches.

No job uses a watermark, because late data must never be dropped. State therefore grows with the
number of keys and is stored in RocksDB or append-only Parquet tables instead of on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from nudgeworks.errors import MissingInputError
from nudgeworks.session import overridden, releasing_pins
from nudgeworks.sources.incremental import UpsertTable, AppendOnlyTable
from nudgeworks.storage import StoragePath

# Defaults; the session configuration takes precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for files arriving in a folder."""
    # By default, Spark ignores new files whose modification time is over a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def count_deliveries(stream: DataFrame) -> DataFrame:
    """Return each batch's distinct rows with a running `deliveries` count and an `is_new` flag.

    Unlike `dropDuplicates`, an aggregate combines duplicates before the shuffle, so a row that is
    redelivered in bulk does not cause skew.
    """
    batch_time = F.col("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(
            F.count("*").alias("deliveries"),
            (F.min(batch_time) == F.max(batch_time)).alias("is_new"),
        )
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears."""
    return count_deliveries(stream).filter("is_new").select(*stream.columns)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint, state and result in one folder.

    `prepare` defines the streaming transformations. `apply` writes each micro-batch to the job's
    tables and commits `table` last. Commits are idempotent per batch ID, so Spark can safely
    replay a batch after an interruption at any point.
    """

    # The schema of each input stream.
    reads: Sequence[StructType]
    table: AppendOnlyTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to read while the job runs."""

    def watch(
        self, *folders: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Create the job's input streams from Parquet landing folders."""
        streams = []
        for folder, schema in zip(folders, self.reads, strict=True):
            if not StoragePath(self.spark, folder).exists():
                raise MissingInputError(
                    f"The folder to watch, {folder}, does not exist"
                )
            streams.append(
                create_file_stream_reader(self.spark, files_per_batch)
                .schema(schema)
                .parquet(folder)
            )
        return streams

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the job or resume it from its checkpoint.

        `every` is the trigger interval. If omitted, the job processes all available input and
        stops. The number of state partitions is fixed on the first start and defaults to the
        session's number of shuffle partitions.
        """
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_STORE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**{"processingTime": every} if every else {"availableNow": True})
            .foreachBatch(self._handle)
        )
        with overridden(self.spark, settings):
            return writer.start()

    def _handle(self, rows: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Consume the replayed batch, because Spark saves its state only when its rows are read.
            rows.write.format("noop").mode("append").save()
            return
        with releasing_pins():
            self.apply(rows, batch_id)


class RunningTotalsJob(StreamJob):
    """Base class for jobs that merge each micro-batch into a small table of running totals."""

    keys: Sequence[str]
    # The aggregate function per column that merges the stored totals with the batch totals.
    totals: Mapping[str, Callable[[str], Column]]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/totals", self.keys)

    @abstractmethod
    def summarize(self, rows: DataFrame) -> DataFrame:
        """Aggregate one micro-batch into the `totals` columns, grouped by `keys`."""

    @abstractmethod
    def derive(self, totals: DataFrame) -> DataFrame:
        """Add derived columns to the totals. Rows that share the first key are passed together."""

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        totals = self.summarize(rows).select(*self.keys, *self.totals)
        if self.table.last_batch >= 0:
            totals = (
                totals.withColumn("changed", F.lit(True))
                .unionByName(self.table.current(), allowMissingColumns=True)
                .withColumn(
                    "changed", F.max("changed").over(Window.partitionBy(self.keys[0]))
                )
                .filter("changed")
                .groupBy(*self.keys)
                .agg(
                    *(agg_fn(name).alias(name) for name, agg_fn in self.totals.items())
                )
            )
        self.table.commit(self.derive(totals), batch_id)

    def result(self) -> DataFrame:
        return self.table.current()
