"""Feeding text files into the record stream.

Every file matching a path pattern is read line by line as a stream, a few
files per micro-batch.  The query's checkpoint records which files were read,
so after a restart no file is read twice and files added later are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.streaming.runner import finish, with_trigger


def stream_lines(spark: SparkSession, pattern: str, files_per_trigger: int = 2) -> DataFrame:
    """A stream of ``value`` = each line's text without its line feed."""
    return (
        spark.readStream.option("maxFilesPerTrigger", int(files_per_trigger))
        .option("lineSep", "\n")
        .text(pattern)
    )


def lines_to_table(stream: DataFrame, output: str, trigger: str = "available") -> None:
    """Append the stream to a Parquet table; the file sink is exactly-once."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{output}/lines")
        .option("checkpointLocation", f"{output}/checkpoint")
    )
    query = with_trigger(writer, trigger).start()
    if trigger == "available":
        finish(query)
