"""Streaming jobs over a folder of tables.

Each function streams a table's own files into a new output folder below the
session's shared folder, stops when all of them are processed, and returns the
result read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.session import new_output_folder, read_table
from airlens.streaming import jobs


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The rows of ``{tables_dir}/{name}.parquet``, a file or a folder of part files, as a stream."""
    table = read_table(spark, tables_dir, name)
    stream = spark.readStream.schema(table.schema)
    if any(f"/{name}.parquet/" in file for file in table.inputFiles()):
        return stream.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    # A stream only starts from a folder, so a single file is picked from its folder by name.
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _run(job, stream: DataFrame) -> DataFrame:
    folder = new_output_folder(stream.sparkSession, "stream")
    return job(stream, f"{folder}/out", f"{folder}/checkpoint")


def streaming_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per run, actual and predicted class, kept while scored rows arrive."""
    return _run(jobs.stream_confusion_counts, table_stream(spark, tables_dir, "model_scores"))


def streaming_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out AUC of each run, kept while its scored rows arrive."""
    return _run(jobs.stream_auc, table_stream(spark, tables_dir, "model_scores"))


def streaming_class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class profile of the respiratory file, kept while its lines arrive."""
    return _run(jobs.stream_class_profile, table_stream(spark, tables_dir, "resp_lines"))


def archive_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated data lines of the archives, appended as they arrive."""
    return _run(jobs.stream_archive_ingest, table_stream(spark, tables_dir, "aqi_archives"))
