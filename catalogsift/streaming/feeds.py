"""Write streams to tables with exactly-once semantics across restarts.

Spark replays an incomplete micro-batch from its checkpoint with the same batch ID. Appends are
labelled with that ID and skipped if already committed, and upserts are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from catalogsift.sources.tables import KeyedTable, Table


@dataclass(frozen=True)
class StreamingPipeline:
    """A streaming DataFrame, its sink table and its micro-batch writer.

    Attributes:
        rows: The streaming result, emitted in update mode.
        table: The sink table.
        write_batch: The ``foreachBatch`` callback, called with each micro-batch and its ID.
        folder: Root of the job's tables and checkpoint. Reuse the same folder to resume.
    """

    rows: DataFrame
    table: Table | KeyedTable
    write_batch: Callable[[DataFrame, int], None]
    folder: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.rows.writeStream.outputMode("update").foreachBatch(
            self.write_batch
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, then stop and return the sink table's rows."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


def batch_label(batch_id: int) -> str:
    """Return the write label for a micro-batch."""
    return f"batch{batch_id}"


def append_once(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if a previous attempt committed it."""
    if batch_label(batch_id) in table.labels():
        # Force evaluation: stateful operators only commit state when the batch is computed.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.append(batch_df, batch_label(batch_id))
