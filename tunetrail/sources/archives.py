"""Export archives (ZIP files) and their JSON members as DataFrames.

An export is a ZIP holding one JSON array of playback records per member.
Spark has no ZIP reader, so decompression runs in an Arrow-batched Python
function on the executors: it opens each archive, applies the member-name
rule before decompressing anything, and yields one row per member.  JSON
parsing then happens JVM-side with `from_json` against the declared schema,
in FAILFAST mode, so a truncated or malformed member fails the job instead
of silently turning into nulls.

A ZIP cannot be split, so parallelism is across archives.  Archives arrive
either as rows of a table with a binary `content` column, or as files read
with `read_archive_files` (the `binaryFile` source).  Executors hold one
archive and one decompressed member at a time; keep Arrow input batches to
a few archives with `spark.sql.execution.arrow.maxBytesPerBatch`.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tunetrail.functions.columns import minutes
from tunetrail.schema import RAW_COLUMNS, RAW_FIELDS, RAW_JSON_RECORD, TS

# Decompression runs on executors; ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An archive member holds audio history when its full name inside the ZIP
# starts with this folder and file prefix and ends with this extension
# (both case-sensitive).  Video history, ReadMe.pdf, __MACOSX entries,
# upper-case extensions and files outside the folder are not read.
AUDIO_MEMBER_PREFIX = "Spotify Extended Streaming History/Streaming_History_Audio_"
AUDIO_MEMBER_SUFFIX = ".json"

# Export files are plain JSON, without the extensions that Spark reads by default.
JSON_RULES = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

MEMBER_FIELDS = [
    T.StructField("member_name", T.StringType(), False),
    T.StructField("selected", T.BooleanType(), False),
    T.StructField("uncompressed_bytes", T.LongType(), False),
    T.StructField("body", T.StringType(), True),
]


def is_audio_member(name: str) -> bool:
    """The member-name rule for audio history."""
    return name.startswith(AUDIO_MEMBER_PREFIX) and name.endswith(AUDIO_MEMBER_SUFFIX)


def _unzip_batches(
    batches: Iterator[pa.RecordBatch],
    content_col: str,
    carry: Sequence[str],
    out_schema: pa.Schema,
    with_bodies: bool,
    selected_only: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = batch.column(content_col)
        carried = [batch.column(c) for c in carry]
        for i in range(batch.num_rows):
            blob = contents[i].as_py()
            if blob is None:
                raise ValueError("archive has no content")
            keys = [col[i].as_py() for col in carried]
            with zipfile.ZipFile(io.BytesIO(blob)) as archive:
                for info in archive.infolist():
                    selected = is_audio_member(info.filename)
                    if selected_only and not selected:
                        continue
                    body = None
                    if selected and with_bodies:
                        body = archive.read(info).decode("utf-8-sig")
                    row = [*keys, info.filename, selected, int(info.file_size), body]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], type=f.type) for v, f in zip(row, out_schema)],
                        schema=out_schema,
                    )


def archive_members(
    archives: DataFrame,
    content_col: str = "content",
    carry: Sequence[str] = ("archive_path",),
    with_bodies: bool = True,
    selected_only: bool = True,
) -> DataFrame:
    """One row per member of each archive.

    Columns: the `carry` columns of the archive, `member_name` (full name
    inside the ZIP), `selected` (the audio-history rule),
    `uncompressed_bytes` and `body` (the member's text, only for selected
    members when `with_bodies`).  With `selected_only` other members are
    skipped without being decompressed.
    """
    carry = list(carry)
    source = archives.select(*carry, content_col)
    if "archive_path" in archives.columns:
        # Spread archives over all tasks: a table of archives may sit in a
        # few files, and unpacking is the costly step.  Archives are chosen by
        # joins on their path, whose shuffle, where there is one, then serves here too.
        source = archives.repartition("archive_path").select(*carry, content_col)
    carried_fields = [source.schema[c] for c in carry]
    spark_schema = T.StructType([*carried_fields, *MEMBER_FIELDS])
    arrow_schema = to_arrow_schema(spark_schema)

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _unzip_batches(
            batches, content_col, carry, arrow_schema, with_bodies, selected_only
        )

    return source.mapInArrow(unzip, spark_schema)


def json_array_body(body: Column) -> Column:
    """The body, or a job failure when it is not text of a JSON array.

    `from_json` would read a lone JSON object as a one-element array and a
    null as no rows; both are malformed members here.
    """
    return F.when(body.rlike(r"^\s*\["), body).otherwise(
        F.raise_error(F.lit("history member is not a JSON array"))
    )


def parse_ts_or_null(text: Column) -> Column:
    """As `parse_ts`, but null for text that is not exactly of this form."""
    form = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$")
    return F.when(form, F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz"))


def parse_ts(text: Column) -> Column:
    """ISO-8601 UTC text (`2024-03-01T12:00:00Z`) to a zone-less timestamp.

    The text is parsed as local wall-clock time after dropping the `Z`, so
    the result is the UTC wall-clock time whatever the session zone.
    Text that is no time fails the job, as a play without a time would be lost.
    """
    parsed = F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")
    unread = F.raise_error(F.concat(F.lit("history record with an unreadable time: "), text))
    return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(unread.cast("timestamp_ntz"))


def is_one_value(body: Column) -> Column:
    """Whether text that starts as JSON holds one value and nothing after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def _framed(body: Column) -> Column:
    return F.concat(F.lit('{"r":'), body, F.lit(',"ok":true}'))


def _frame(record: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("r", T.ArrayType(record)), T.StructField("ok", T.BooleanType())])


def member_records(body: Column, record: T.StructType = RAW_JSON_RECORD) -> Column:
    """A member's records; a body that is anything but one JSON array fails the job.

    The parser stops at the end of a first value and would drop what follows.
    So the body is read as a field of an object with another field after it,
    which is only found if the body ends where its array does.  A body may still
    bring fields of its own to that object; in an array such text is no JSON.
    """
    parsed = F.from_json(_framed(json_array_body(body)), _frame(record), {**JSON_RULES, "mode": "FAILFAST"})
    return F.when(parsed["ok"] & is_one_value(body), parsed["r"]).otherwise(
        F.raise_error(F.lit("history member is not one JSON array")).cast(T.ArrayType(record))
    )


def parsed_or_corrupt(body: Column, record: T.StructType = RAW_JSON_RECORD) -> Column:
    """A member's records, or null where `member_records` would fail the job."""
    frame = _frame(record).add("corrupt", T.StringType())
    parsed = F.from_json(_framed(body), frame, {**JSON_RULES, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "corrupt"})
    return F.when(body.rlike(r"^\s*\[") & is_one_value(body) & parsed["corrupt"].isNull(), parsed["r"])


def parse_members(members: DataFrame, body_col: str = "body", carry: Sequence[str] = ()) -> DataFrame:
    """Explode member bodies (JSON arrays) into raw records.

    Parses against the declared record schema in FAILFAST mode: missing
    keys give null, unknown keys are ignored, malformed JSON fails the job.
    Output: `carry` columns, the 21 raw fields and `mins_played`.
    """
    exploded = members.select(*carry, F.inline(member_records(F.col(body_col))))
    fields = [
        parse_ts(F.col(TS)).alias(TS) if name == TS else F.col(name).cast(dtype).alias(name)
        for name, dtype in RAW_FIELDS
    ]
    return exploded.select(*carry, *fields, minutes("ms_played").alias("mins_played"))


def ingest_archives(
    archives: DataFrame, content_col: str = "content", carry: Sequence[str] = ("archive_path",)
) -> DataFrame:
    """Raw playback records of every audio member of every archive.

    Output: `carry` columns, `member_name`, the 21 raw fields and
    `mins_played`.  Repeated records and every export of an account are
    kept.
    """
    members = archive_members(archives, content_col, carry, with_bodies=True, selected_only=True)
    return parse_members(members, "body", [*carry, "member_name"])


def member_inventory(archives: DataFrame, content_col: str = "content") -> DataFrame:
    """Every member of every archive, whether it is read, and its record count.

    `records` is the length of a selected member's JSON array, and null for
    members that are not read.  A selected member that is not a JSON array
    fails the job.
    """
    members = archive_members(archives, content_col, ("archive_path",), True, False)
    return members.select(
        "archive_path",
        "member_name",
        "selected",
        F.when(F.col("selected"), F.size(member_records(F.col("body"))))
        .cast("bigint")
        .alias("records"),
        "uncompressed_bytes",
    )


def read_archive_files(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Archives landed as files: `archive_path`, `exported_at` (file time), `content`."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(
            F.col("path").alias("archive_path"),
            F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
            F.col("content"),
        )
    )


__all__ = [
    "AUDIO_MEMBER_PREFIX",
    "AUDIO_MEMBER_SUFFIX",
    "RAW_COLUMNS",
    "archive_members",
    "ingest_archives",
    "is_audio_member",
    "json_array_body",
    "member_inventory",
    "parse_members",
    "parse_ts",
    "read_archive_files",
]
