"""Newest-export selection, the unified history, and jobs built from others."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from compare import duck_for, duck_rows, first_difference, spark_rows
from test_archives import ARCHIVE_SCHEMA, FOLDER, make_zip, record
from tunetrail.operators import metrics
from tunetrail.plans import listener, refresh
from tunetrail.plans.refresh import read_account_plays
from tunetrail.sources.tables import read_audio_history, read_export_archives, read_history_members
from tunetrail.sources.unified import newest_archives, newest_members, unified_history
import json


def archive(i):
    # A made-up export holding one record.
    return make_zip({f"{FOLDER}/Streaming_History_Audio_2020_0.json": json.dumps([record(i)])})


def test_newest_archive_breaks_ties_by_path(spark):
    when = dt.datetime(2024, 5, 1)
    rows = [("b.zip", 1, when, archive(1)), ("a.zip", 1, when, archive(2)),
            ("old.zip", 1, dt.datetime(2023, 1, 1), archive(3)), ("c.zip", 2, when, archive(4))]
    frame = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    assert sorted(r.archive_path for r in newest_archives(frame).collect()) == ["b.zip", "c.zip"]


def test_newest_members_keep_every_member_of_the_newest_export(spark):
    rows = [("x/1.json", 1, dt.datetime(2024, 1, 1), "[]"), ("x/2.json", 1, dt.datetime(2024, 1, 1), "[]"),
            ("y/1.json", 1, dt.datetime(2023, 1, 1), "[]"), ("z/1.json", 2, dt.datetime(2022, 1, 1), "[]")]
    frame = spark.createDataFrame(rows, "member_path string, account_id long, exported_at timestamp_ntz, body string")
    assert sorted(r.member_path for r in newest_members(frame).collect()) == ["x/1.json", "x/2.json", "z/1.json"]


def test_unified_history_counts(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    audio = read_audio_history(spark, tables)
    archives = read_export_archives(spark, tables)
    members = read_history_members(spark, tables)
    unified = unified_history(audio, archives, members)
    counts = {r.source: r["count"] for r in unified.groupBy("source").count().collect()}
    assert counts["audio_history"] == audio.count()
    from tunetrail.sources.archives import ingest_archives
    from tunetrail.sources.members import ingest_members
    assert counts["export_archives"] == ingest_archives(newest_archives(archives)).count()
    assert counts.get("history_members", 0) == ingest_members(newest_members(members)).count()


def test_account_summary_equals_summary_of_refreshed_table(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    path = f"{scratch}/accounts"
    refresh.apply_archives(spark, read_export_archives(spark, tables), path)
    expected = metrics.listening_summary(read_account_plays(spark, path), ("account_id",))
    got = refresh.account_summary_from_exports(spark, tables)
    assert not first_difference(spark_rows(got), spark_rows(expected))


def test_dashboard_tables_equal_the_single_jobs(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    manifest = {r.table: r for r in refresh.dashboard_tables_refresh(spark, tables).collect()}
    assert set(manifest) == set(refresh.DASHBOARD_TABLES)
    pairs = {
        "summary": listener.listener_summary_report,
        "top_artists": listener.listener_top_artists,
        "hyperfixation_songs": listener.listener_hyperfixation_songs,
        "top_songs_cumulative": listener.listener_top_songs_cumulative,
        "daily_minutes_trend": listener.listener_daily_minutes_trend,
    }
    for name, job in pairs.items():
        written = spark.read.parquet(manifest[name].path)
        expected = job(spark, tables)
        assert manifest[name].rows == expected.count()
        diff = first_difference(spark_rows(written.select(*expected.columns)), spark_rows(expected))
        assert not diff, (name, diff)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    plays = listener.plays(spark, tables)
    a = spark_rows(metrics.listening_summary(plays, ("username",)))
    b = spark_rows(metrics.listening_summary(plays.repartition(13, F.rand(3)), ("username",)))
    assert a == b


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_unified_history_table_and_member_parts_match_sql(spark, data_dir, name):
    from tunetrail.plans.ingest import INGEST_UNPACKED_MEMBERS_SQL, RAW_OUT

    tables = f"{data_dir}/{name}"
    con = duck_for(tables)
    cols = ", ".join(RAW_OUT)
    members = INGEST_UNPACKED_MEMBERS_SQL.replace(
        "FROM history_members WHERE",
        "FROM history_members h WHERE h.exported_at = (SELECT max(exported_at) FROM history_members m"
        " WHERE m.account_id = h.account_id) AND",
    )
    sql = (
        f"SELECT 'audio_history' AS source, {cols} FROM "
        f"(SELECT *, ms_played / 60000 AS mins_played FROM audio_history) "
        f"UNION ALL SELECT 'history_members' AS source, {cols} FROM ({members})"
    )
    unified = unified_history(
        read_audio_history(spark, tables), read_export_archives(spark, tables), read_history_members(spark, tables)
    ).where(F.col("source") != "export_archives")
    assert spark_rows(unified) == duck_rows(con, sql)


def test_chosen_archives_cross_one_shuffle(spark, data_dir):
    """Even where the list of chosen archives is too long to broadcast."""
    from tunetrail.sources.archives import ingest_archives

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        chosen = newest_archives(read_export_archives(spark, f"{data_dir}/sf0.001"))
        plan = ingest_archives(chosen, carry=("account_id",))._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("Exchange hashpartitioning(archive_path") == 2  # contents, and the list of chosen paths
