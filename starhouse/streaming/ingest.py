"""Continuous ingest of landed sales files.

Two streaming queries read the landing folder with the same parser as the
batch ingest: one appends typed rows, the other appends malformed lines to
the quarantine.  Both use Spark's file sink, whose commit log together with
the query checkpoint gives exactly-once output across stops and restarts;
readers of the output folders see only committed files.  Nothing is dropped
for lateness: there is no watermark, every landed line is parsed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starhouse.sources.catalog import feed_root
from starhouse.sources.feed import classify_lines, quarantined_lines, typed_rows
from starhouse.sources.raw import extract_path
from starhouse.sources.schemas import CRM_SALES_FEED


@dataclass
class IngestPaths:
    """Where a continuous ingest keeps its output and progress."""

    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/crm_sales_details"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def landed_lines(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder (or glob) as a stream of landed lines, oldest files first."""
    reader = spark.readStream.schema(CRM_SALES_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def start_sales_ingest(spark: SparkSession, landing_path: str, paths: IngestPaths,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       processing_time: str = "1 minute") -> list[StreamingQuery]:
    """Start the row and quarantine streams; returns both queries.

    ``available_now`` processes everything landed so far and stops (the
    scheduled-run mode); otherwise the streams keep running on
    ``processing_time`` triggers.  Restarting with the same ``paths`` resumes
    where the previous run stopped.
    """
    classified = classify_lines(landed_lines(spark, landing_path, max_files_per_trigger))
    outputs = [("rows", typed_rows(classified), paths.rows),
               ("quarantine", quarantined_lines(classified), paths.quarantine)]
    queries = []
    for name, df, out in outputs:
        writer = df.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint(name))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        queries.append(writer.start(out))
    return queries


def run_sales_ingest(spark: SparkSession, landing_path: str, paths: IngestPaths,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed so far, wait for both streams, and return all ingested rows."""
    for q in start_sales_ingest(spark, landing_path, paths, True, max_files_per_trigger):
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return spark.read.schema(typed_rows(classify_lines(spark.createDataFrame([], CRM_SALES_FEED))).schema).parquet(
        paths.rows)


def feed_landing_path(source_dir: str) -> str:
    """A glob matching the landed-lines table of a source folder (file sources need a folder or glob)."""
    path = extract_path(source_dir, "crm_sales_feed")
    return path[:-1] + "[" + path[-1] + "]"


def streaming_sales_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the landed sales lines of a source folder as a stream; calling it again resumes.

    Rows, quarantine and progress stay in the catalog's folder.
    """
    paths = IngestPaths(feed_root(spark, source_dir, "streamed"))
    return run_sales_ingest(spark, feed_landing_path(source_dir), paths)
