"""Tell sound export archives from damaged ones, without failing on the latter.

`ingest_archives` stops at the first malformed member, which is right where every
upload has been checked and wrong at the door, where one bad upload would keep
everyone's history out.  Here each archive gets a verdict; only archives that
ingestion reads without an error are `loaded`.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetrail.schema import RAW_JSON_RECORD, TS
from tunetrail.sources.archives import is_audio_member, parsed_or_corrupt, parse_ts_or_null

UNREADABLE, NO_HISTORY, DAMAGED, LOADED = "unreadable", "no_history", "damaged", "loaded"

_MEMBER_ROW = "archive_path string, account_id long, readable boolean, member_name string, body string"


def _audio_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each audio member, with a null body if it can't be unpacked; one row for an archive without any."""
    types = [pa.string(), pa.int64(), pa.bool_(), pa.string(), pa.string()]
    names = ["archive_path", "account_id", "readable", "member_name", "body"]

    def row(*values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

    for batch in batches:
        for path, account, content in zip(*(batch.column(c) for c in ("archive_path", "account_id", "content")), strict=True):
            keys = path.as_py(), account.as_py()
            try:
                archive = zipfile.ZipFile(io.BytesIO(content.as_py()))
            # A damaged directory ends in an error of any kind, depending on the field hit.
            except Exception:
                yield row(*keys, False, None, None)
                continue
            members = [m for m in archive.infolist() if is_audio_member(m.filename)]
            if not members:
                yield row(*keys, True, None, None)
            for member in members:
                try:
                    body = archive.read(member).decode("utf-8-sig")
                except MemoryError:
                    raise  # says nothing about the member
                except Exception:
                    body = None
                yield row(*keys, True, member.filename, body)


def _is_sound(records: Column) -> Column:
    """Whether all elements are objects whose times are times."""
    time = lambda r: r[TS].isNull() | parse_ts_or_null(r[TS]).isNotNull()
    return F.forall(records, lambda r: r.isNotNull() & time(r))


def judge_archives(archives: DataFrame) -> DataFrame:
    """One row per archive: archive_path, account_id, status, audio_members, records, bad_members.

    `status` is `unreadable` if the content has no readable ZIP directory, else
    `no_history` if that lists no audio member, else `damaged` if one of them is
    bad, else `loaded`.  A member is bad if it can't be unpacked whole, is not
    exactly one JSON array of objects, or holds a time, number or truth value
    that does not fit its field.  `bad_members` are their names in binary order;
    `records` counts the elements of all audio members of a loaded archive.

    Each archive and member is unpacked by itself in a task; only names and counts are shuffled.
    """
    spread = archives.select("archive_path", "account_id", "content").repartition("archive_path")
    members = spread.mapInArrow(_audio_bodies, _MEMBER_ROW)
    parsed = members.withColumn("_parsed", parsed_or_corrupt(F.col("body"), RAW_JSON_RECORD))
    sound = F.coalesce(_is_sound(F.col("_parsed")), F.lit(False))
    judged = parsed.select(
        "archive_path", "account_id", "readable", "member_name",
        F.when(F.col("member_name").isNotNull(), ~sound).alias("bad"),
        F.size("_parsed").cast("long").alias("n"),
    )
    counted = judged.groupBy("archive_path", "account_id").agg(
        F.min("readable").alias("readable"),
        F.count("member_name").alias("audio_members"),
        F.sum("n").alias("n"),
        F.sort_array(F.collect_list(F.when(F.col("bad"), F.col("member_name")))).alias("bad_members"),
    )
    status = (
        F.when(~F.col("readable"), UNREADABLE)
        .when(F.col("audio_members") == 0, NO_HISTORY)
        .when(F.size("bad_members") > 0, DAMAGED)
        .otherwise(LOADED)
    )
    return counted.select(
        "archive_path", "account_id", status.alias("status"), "audio_members",
        F.when(status == LOADED, F.col("n")).otherwise(F.lit(0).cast("long")).alias("records"),
        "bad_members",
    )
