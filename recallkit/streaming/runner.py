"""Start streaming queries that write to a zone."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recallkit.storage.files import Folder
from recallkit.storage.zone import Change, Zone


class LostCheckpointError(RuntimeError):
    """Raised when a stream has written to the zone but the checkpoint tracking its processed input is missing."""


def start_stream(
    stream_df: DataFrame,
    zone: Zone,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    With a `trigger_interval` such as `30 seconds`, the query keeps running; without one, it processes the backlog
    and stops. The checkpoint is stored in the zone, so restarting with the same name resumes the stream.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", _checkpoint_folder(zone, name).uri
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def start_exactly_once_stream(
    stream_df: DataFrame,
    zone: Zone,
    name: str,
    write_batch: Callable[[Change, DataFrame], object],
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Like `start_stream`, but commit the output of `write_batch` exactly once per micro-batch.

    Spark replays the last batch after a crash. The batch ID is committed atomically with the batch's writes, so
    an already committed batch is detected and skipped.
    """
    batch_id_key = f"stream:{name}"
    if (
        zone.mark(batch_id_key) is not None
        and not _checkpoint_folder(zone, name).names()
    ):
        raise LostCheckpointError(
            f"restore {_checkpoint_folder(zone, name).uri}, or start the stream in a new zone"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = zone.mark(batch_id_key)
        if last_committed_id is not None and batch_id <= last_committed_id:
            # A stateful query only commits its state when the batch is consumed, so write it to the noop sink.
            batch_df.write.format("noop").mode("append").save()
            return
        with zone.change() as change:
            write_batch(change, batch_df)
            change.marks[batch_id_key] = batch_id

    return start_stream(stream_df, zone, name, process_batch, trigger_interval, mode)


def _checkpoint_folder(zone: Zone, name: str) -> Folder:
    return Folder(zone.spark, f"{zone.root}/_streams/{name}")
