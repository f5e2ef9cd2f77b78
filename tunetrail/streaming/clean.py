"""Clean raw records continuously into the cleaned plays table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tunetrail.operators.cleaning import clean_plays


def start_clean_stream(
    raw_stream: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append the cleaned plays of a raw record stream to a Parquet table.

    Cleaning is a stateless projection and filter.  The file sink records
    every committed micro-batch in its own log, so files of a batch that is
    retried after a failure are never read twice: each input row lands
    exactly once.  `available_now` processes what has landed and stops;
    otherwise the query keeps running.
    """
    writer = (
        clean_plays(raw_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", sink_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
