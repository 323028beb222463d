"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelens.schemas import SCHEMAS
from pricelens.session import SHUFFLE_PARTITIONS, temporary_setting
from pricelens.sources.scratch import scratch_scope


class StreamingJob(ABC):
    """Streams Parquet files from input directories and maintains its tables under ``location``.

    After a restart, Spark may replay the last micro-batch with the same batch ID. Every write is
    keyed by that ID and reads only the output of earlier batches, so replays are idempotent.
    """

    # Input table names. Each is read from the input subdirectory of the same name.
    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one stream per input."""
        return streams[0]

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of transformed rows to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Poll for new files every ``interval``, or process available files and stop if unset."""
        streams = []
        for table in self.inputs:
            reader = self.spark.readStream.schema(SCHEMAS[table])
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            streams.append(reader.parquet(f"{input_dir}/{table}"))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._write_and_tidy)
        )
        # Each batch commits every state partition, so Spark's default of 200 is rarely suitable.
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS, None) or cores
        with temporary_setting(self.spark, SHUFFLE_PARTITIONS, num_partitions):
            return writer.start()

    def _write_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch_df, batch_id)
