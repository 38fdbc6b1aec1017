"""Run streaming queries that write to published tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mostrador.session import temporary_staging
from mostrador.sinks.published import PublishedTable

WriteBatch = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger and compaction settings for a streaming query.

    If `every` is set to an interval such as "1 minute", the query runs until stopped. Otherwise it
    processes the available files and terminates, and the next run resumes from the checkpoint.

    Compaction is tiered: files are merged every `compact_after` batches, and that many merged
    folders are merged again in turn. This keeps both folder count and write amplification low.
    Superseded files are retained for active readers until the next compaction.
    """

    every: str | None = None
    files_per_batch: int | None = None
    compact_after: int = 16

    def __post_init__(self) -> None:
        if self.compact_after < 2:
            raise ValueError("a compaction merges at least two batches")

    def folders_to_merge(self, num_batches: int) -> int:
        """Return how many of a table's latest folders to compact after `num_batches` batches."""
        num_folders = 1
        while num_batches % self.compact_after == 0:
            num_batches = num_batches // self.compact_after
            num_folders = num_folders + self.compact_after - 1
        return num_folders


AVAILABLE_NOW = StreamTrigger()


def run_stream(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: WriteBatch,
    tables: Sequence[PublishedTable],
    trigger: StreamTrigger,
) -> DataFrame:
    """Call `write_batch(batch_df, run_id)` on each micro-batch and return the rows of `tables[0]`.

    The checkpoint is stored in that table's folder. On restart, Spark replays an interrupted batch
    with the same `run_id`, and tables that already committed it skip the duplicate write. For
    stateful queries, `write_batch` must consume all rows even on replay, or state is not saved.
    """
    primary_table = tables[0]
    superseded_paths: dict[PublishedTable, list[str]] = {}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_staging():
            write_batch(batch_df, f"batch-{batch_id}")
        if (num_folders := trigger.folders_to_merge(batch_id + 1)) > 1:
            for table in tables:
                table.compact(num_folders)
                table.remove_unused(superseded_paths.get(table, []))
                superseded_paths[table] = table.unused_paths()

    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{primary_table.folder}/stream")
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return primary_table.read()
