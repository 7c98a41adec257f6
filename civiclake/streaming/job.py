"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from civiclake.session import SHUFFLE_PARTITIONS_KEY, overridden, shuffle_partitions


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that reads `COLUMNS` and stores its checkpoint and tables in `folder`."""

    COLUMNS: ClassVar[tuple[str, ...]]

    spark: SparkSession
    folder: str

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the job's checkpointed stream writer, ready to start with any trigger."""
        return self._sink(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def catch_up(
        self, stream: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Process all data available since the last checkpoint, stop, and return the result.

        The first run permanently sets the number of state store partitions to `num_partitions`,
        which defaults to the session's number of shuffle partitions.
        """
        writer = self.writer(stream).trigger(availableNow=True)
        num_partitions = num_partitions or shuffle_partitions(self.spark)
        with overridden(self.spark, SHUFFLE_PARTITIONS_KEY, num_partitions):
            query = writer.start()
        query.awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch. Can be called while the job runs."""

    @abstractmethod
    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""
