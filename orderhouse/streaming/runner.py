"""Start streaming queries with checkpoints stored alongside their output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderhouse.plans.warehouse import Warehouse
from orderhouse.runtime import session_setting

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming job ``name``, or resume it from its checkpoint.

    Args:
        every: Processing-time trigger interval, such as ``"5 minutes"``. If omitted, the job
            processes all available data and stops, which suits scheduled runs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/stream_checkpoints/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with (
        session_setting(
            stream.sparkSession, _STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER
        ),
        session_setting(stream.sparkSession, _CHANGELOG_CHECKPOINTING_CONF, "true"),
    ):
        return writer.start()
