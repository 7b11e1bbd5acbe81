"""Write a stream to a table store with exactly-once semantics for each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gradestar.session import (
    SHUFFLE_PARTITIONS_KEY,
    session_setting,
    get_shuffle_partitions,
)
from gradestar.sinks.store import Release, TableStore

_NO_BATCH_ID = -1


def run_stream(
    stream: DataFrame,
    store: TableStore,
    job_name: str,
    apply_batch: Callable[[Release, DataFrame], None],
    poll_seconds: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Process all available input and return, or keep polling for new input if ``poll_seconds`` is set.

    Spark checkpoints under the store's root and replays the unfinished batch after a restart. The batch ID is
    committed together with the batch's writes, so a replay of an already committed batch is skipped.
    Streaming aggregations emit their updated rows and keep their state in ``state_partitions`` partitions.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.apply_once(
            job_name, batch_id, lambda release: apply_batch(release, batch_df)
        ):
            # A stateful query commits its state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with session_setting(
        store.spark,
        SHUFFLE_PARTITIONS_KEY,
        state_partitions or get_shuffle_partitions(store.spark),
    ):
        query = writer.option(
            "checkpointLocation", f"{store.root}/_progress/{job_name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    # No batch runs when there is no input, so apply an empty one to ensure the output tables exist.
    store.apply_once(
        job_name,
        _NO_BATCH_ID,
        lambda release: apply_batch(
            release, store.spark.createDataFrame([], stream.schema)
        ),
    )
