"""Remove passages of three or more lines that an earlier document already holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return `docs` with repeated runs of lines cut out of `text`, plus n_removed (lines, long).

    Each run of `window` consecutive lines is one window; windows overlap.  Of
    equal windows the first stays, in order of doc_id, then of the text's
    hash, then of position; the lines that later ones cover go.  Where a
    window overlaps its own first occurrence, the first keeps its lines.
    Lines are equal if they are so without white space at their ends.
    Windows without any other character are no passages.

    Texts that are null or have fewer lines stay as they are.  Rows that repeat
    both doc_id and text are one document and get one result.  Other columns
    pass through, also ones of the names used here for intermediate steps.
    """
    key, lines = F.xxhash64("text"), F.split("text", "\n", -1)
    rows = docs.select("doc_id", key.alias("key"), lines.alias("lines")).where(F.size("lines") >= window)
    trimmed = F.transform("lines", lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")))
    windows = (
        rows.select("doc_id", "key", trimmed.alias("lines"))
        .select("doc_id", "key", F.posexplode(_runs(F.col("lines"), window)).alias("at", "run"))
        .where(F.concat_ws("", "run") != "")
        .select("doc_id", "key", "at", F.xxhash64("run").alias("h"), F.xxhash64(F.lit(1), "run").alias("g"))
    )
    spot = F.struct("doc_id", "key", "at")
    repeated = (
        windows.groupBy("h", "g").agg(F.min(spot).alias("first"), F.count("*").alias("n")).where("n > 1")
    )
    later = windows.join(repeated, ["h", "g"]).where(~spot.eqNullSafe(F.col("first")))
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.key"))
    start = F.when(own, F.greatest("at", F.col("first.at") + window)).otherwise(F.col("at"))
    covered = (
        later.select("doc_id", "key", start.alias("start"), (F.col("at") + window - 1).alias("end"))
        .where("start <= end")
        .select("doc_id", "key", F.explode(F.sequence("start", "end")).alias("line"))
        .groupBy(F.col("doc_id").alias("_doc"), F.col("key").alias("_key"))
        .agg(F.collect_set("line").alias("_cut"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("c._cut"))
    text = F.when(F.col("c._cut").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")
    )
    joined = docs.alias("d").join(
        covered.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c._doc")) & (key == F.col("c._key")), "left"
    )
    others = [text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns if c != "n_removed"]
    return joined.select(*others, F.coalesce(F.size("c._cut"), F.lit(0)).cast("long").alias("n_removed"))


def _runs(lines: Column, window: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(lines) - window + 1)
    return F.transform(starts, lambda k: F.slice(lines, k, window))
