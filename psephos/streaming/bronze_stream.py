"""Results files to bronze as a stream: each landed file once, resuming after a stop.

The file source lists the landing folder and takes files oldest first; the
Parquet file sink and the checkpoint together commit each micro-batch exactly
once, so a stopped query restarted on the same checkpoint neither loses nor
repeats a file. Bronze typing is stateless, so no state store is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from psephos.sources.bronze import bronze_results


def start_bronze_stream(spark: SparkSession, landing_dir: str, raw_schema: StructType,
                        table_path: str, checkpoint_path: str, files_per_batch: int = 100,
                        available_now: bool = True, max_file_age: str = "36500d"):
    """Start the stream from ``landing_dir`` into the bronze table at ``table_path``.

    Files are taken oldest first; ``max_file_age`` is wide because late
    re-sent files can land long after the first ones.
    """
    raw = (spark.readStream.schema(raw_schema)
           .option("maxFilesPerTrigger", files_per_batch)
           .option("latestFirst", "false")
           .option("maxFileAge", max_file_age)
           .parquet(landing_dir))
    writer = (bronze_results(raw).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_path)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start(table_path)


def run_bronze_stream(spark: SparkSession, landing_dir: str, raw_schema: StructType,
                      table_path: str, checkpoint_path: str,
                      files_per_batch: int = 100) -> DataFrame:
    """Process every file landed so far, then return the bronze table."""
    query = start_bronze_stream(spark, landing_dir, raw_schema, table_path, checkpoint_path,
                                files_per_batch)
    query.awaitTermination()
    return spark.read.parquet(table_path)
