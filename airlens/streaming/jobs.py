"""Streaming versions of four batch jobs.

* Confusion counts of scored rows that arrive over time, where retried writes
  may deliver a scored row twice, even in different micro-batches: the seen
  (run_id, county_id, yr) keys are kept in the stream's state.
* The held-out AUC of each run while its scored rows arrive, from a histogram of
  scores per run and class.
* The class profile of the respiratory file while its lines arrive.
* Archive consolidation as archives land in a folder: an archive path seen
  before is skipped, and the data lines are appended to a year-partitioned
  parquet sink whose commit log makes every line appear exactly once.

Each function takes a streaming DataFrame, an output folder and a checkpoint
folder; rerunning with the same checkpoint resumes after the last finished
batch.  With the default trigger the call processes all available input,
stops, and returns the result read from the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlens.operators import metrics, profile
from airlens.session import shared_folder
from airlens.sources import archives as ar
from airlens.sources.labelled import parse_resp
from airlens.streaming.sinks import latest_values, run_updates

CONFUSION_SCHEMA = "run_id bigint, label double, prediction double, count bigint"
HISTOGRAM_SCHEMA = "run_id bigint, label double, score double, n_prob int, n bigint"
#: Decimal places of the scores that the histograms count by.
HISTOGRAM_DIGITS = 3
PROFILE_SCHEMA = "label double, avggood double, avgunhealthy double, avgmaxaqi double"
CONSOLIDATED_SCHEMA = "path string, member string, line_no int, line string, year int"


def confusion_counts_updates(scores: DataFrame) -> DataFrame:
    """Streaming counts per (run_id, label, prediction), copies counted once."""
    distinct = scores.select("run_id", "county_id", "yr", "label", "prediction") \
        .dropDuplicates(["run_id", "county_id", "yr"])
    return distinct.groupBy("run_id", "label", "prediction").agg(F.count(F.lit(1)).alias("count"))


def stream_confusion_counts(scores: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    run_updates(confusion_counts_updates(scores), out_dir, checkpoint)
    spark = scores.sparkSession
    return latest_values(spark, out_dir, ["run_id", "label", "prediction"], CONFUSION_SCHEMA)


def score_histogram_updates(scores: DataFrame) -> DataFrame:
    """Streaming counts per (run_id, label, rounded score), copies counted once."""
    distinct = scores.select("run_id", "county_id", "yr", "label", F.round(F.get("probability", 1), HISTOGRAM_DIGITS).alias("score"),
                             F.size("probability").alias("n_prob")).dropDuplicates(["run_id", "county_id", "yr"])
    return distinct.groupBy("run_id", "label", "score", "n_prob").agg(F.count(F.lit(1)).alias("n"))


def stream_auc(scores: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """run_id, rows, positives, negatives and auc_roc of all rows that have arrived.

    Scores that round to the same thousandth count as ties, so a run never holds more
    than 1001 counts for each class.
    """
    shared_folder(scores.sparkSession)
    run_updates(score_histogram_updates(scores), out_dir, checkpoint)
    cells = latest_values(scores.sparkSession, out_dir, ["run_id", "label", "score", "n_prob"], HISTOGRAM_SCHEMA)
    return metrics.auc_from_cells(cells.checkpoint(eager=True))


def class_profile_updates(lines: DataFrame) -> DataFrame:
    """Streaming class profile of respiratory lines (parsed as in the batch reader)."""
    return profile.class_profile(parse_resp(lines), "label")


def stream_class_profile(lines: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    run_updates(class_profile_updates(lines), out_dir, checkpoint)
    return latest_values(lines.sparkSession, out_dir, ["label"], PROFILE_SCHEMA)


def archive_lines_stream(archives: DataFrame, start: int = ar.FIRST_YEAR, end: int = ar.END_YEAR) -> DataFrame:
    """Data lines of arriving archives; each archive path is expanded once.

    The state keeps one entry per archive path seen, not per line.
    """
    selected = ar.select_archives(archives.select("path", "content"), start, end)
    fresh = selected.dropDuplicates(["path"]).select("path", "content")
    data = ar.data_lines(ar.member_lines(fresh))
    return data.select("path", "member", "line_no", "line", ar.template_year(F.col("path")).alias("year"))


def stream_archive_ingest(archives: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
                          ) -> DataFrame | StreamingQuery:
    """Append consolidated lines of arriving archives to a year-partitioned parquet folder.

    With ``available_now`` false the ingest goes on, and its running query is returned.
    """
    query = (archive_lines_stream(archives).writeStream.format("parquet").outputMode("append")
             .partitionBy("year").option("checkpointLocation", checkpoint).option("path", out_dir))
    if not available_now:
        return query.start()
    query.trigger(availableNow=True).start().awaitTermination()
    spark = archives.sparkSession
    return spark.read.schema(CONSOLIDATED_SCHEMA).parquet(out_dir).select(
        "year", "path", "member", "line_no", "line")
