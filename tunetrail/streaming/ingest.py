"""Ingest export archives as they land, exactly once per archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tunetrail.schema import RAW_COLUMNS
from tunetrail.sources.archives import ingest_archives


def start_archive_ingest(
    archives_stream: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Unpack arriving archives and append their raw records to a table.

    The stream source remembers which archive files it has handed out and
    the file sink commits each micro-batch atomically in its log, so every
    archive's records reach the table once however often the job restarts.
    Archives are never dropped for arriving late.  A malformed member fails
    the batch, and the job stops without committing it.
    """
    raw = ingest_archives(archives_stream, carry=("archive_path",)).select(
        "archive_path", "member_name", *RAW_COLUMNS, "mins_played"
    )
    writer = (
        raw.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", sink_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
