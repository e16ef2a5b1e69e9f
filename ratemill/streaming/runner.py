"""Runner for streaming queries that write to a warehouse."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_available(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call `process_batch` on each micro-batch of the data that arrived since the last run, then return.

    Progress is checkpointed in the warehouse under `stream_name`. After an interruption, Spark replays the unfinished
    batch with the same batch ID, so `process_batch` must be idempotent.
    """
    spark = warehouse.spark
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")

    def process_in_warehouse_session(batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch belongs to a cloned session, with its own cached file listings and no adaptive query execution.
        view_name = f"ratemill_batch_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view_name)
        try:
            process_batch(spark.table(f"{global_temp_db}.{view_name}"), batch_id)
        finally:
            spark.catalog.dropGlobalTempView(view_name)
        log.info("%s: finished batch %d", stream_name, batch_id)

    query = (
        stream_df.writeStream.foreachBatch(process_in_warehouse_session)
        .option("checkpointLocation", f"{warehouse.root}/streams/{stream_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
