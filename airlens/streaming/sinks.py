"""Durable outputs for streaming aggregations.

An aggregation stream runs in update mode: each micro-batch emits only the
groups whose values changed.  ``foreachBatch`` appends those rows, tagged with
the batch id, to a parquet table; a replayed batch (after a crash between
write and commit) rewrites the same batch id, so reading the newest row per
key gives exactly the state the checkpoint holds.  Progress and aggregation
state live in the checkpoint folder, so a stopped run resumes where its last
finished batch ended.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def _append_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwrite only this batch's partition: a replayed batch replaces itself.
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL).parquet(out_dir))
    return write


def run_updates(updates: DataFrame, out_dir: str, checkpoint: str, name: str | None = None,
                available_now: bool = True):
    """Start an update-mode stream that appends changed groups to ``out_dir``.

    With ``available_now`` the query processes everything present and stops;
    the call waits for it.  Returns the streaming query.
    """
    writer = (updates.writeStream.outputMode("update").foreachBatch(_append_batch(out_dir))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_values(spark: SparkSession, out_dir: str, key: list[str], schema: str) -> DataFrame:
    """The newest row of every key across all appended batches."""
    try:
        rows = spark.read.schema(f"{schema}, {BATCH_COL} bigint").parquet(out_dir)
    except AnalysisException as problem:
        # Before the first batch there is no folder; any other failure is a real one.
        if problem.getCondition() not in ("PATH_NOT_FOUND",):
            raise
        return spark.createDataFrame([], schema)
    newest = Window.partitionBy(*key).orderBy(F.desc(BATCH_COL))
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return rows.withColumn("_r", F.row_number().over(newest)).where("_r = 1").select(*cols)
