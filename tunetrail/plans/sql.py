"""DuckDB SQL stating what the cleaning rules compute, used by tests.

`CLEAN_PLAYS_SQL` defines the cleaned plays over a view `audio_history` as
common table expressions `repaired` and `clean`; query SQL elsewhere builds
on it.  Sums of milliseconds are cast to DOUBLE before dividing so both
engines round the same way.
"""

# The offline repair and play rules, as CTEs `repaired` and `clean`.
CLEAN_PLAYS_SQL = """
WITH repaired AS (
  SELECT *,
    CASE
      WHEN NOT offline OR offline_timestamp = 1 THEN ts
      WHEN offline_timestamp < 10000000000 AND offline_timestamp >= -62135596800
        THEN make_timestamp(offline_timestamp * 1000000)
      WHEN offline_timestamp >= 10000000000 AND offline_timestamp <= 253402300799999
        THEN make_timestamp(offline_timestamp * 1000)
      ELSE NULL
    END AS rts,
    CASE
      WHEN NOT offline OR offline_timestamp = 1 THEN NULL
      WHEN offline_timestamp < 10000000000 THEN 'seconds'
      WHEN offline_timestamp >= 10000000000 THEN 'milliseconds'
    END AS unit
  FROM audio_history
),
clean AS (
  SELECT
    CAST(rts AS DATE) AS date,
    rts AS ts,
    spotify_track_uri,
    master_metadata_album_artist_name,
    master_metadata_album_album_name,
    master_metadata_track_name,
    ms_played / 60000 AS mins_played,
    reason_start,
    reason_end,
    shuffle,
    skipped,
    TRUE AS played,
    offline,
    incognito_mode,
    platform,
    ms_played,
    ts AS raw_ts,
    username
  FROM repaired
  WHERE spotify_track_uri IS NOT NULL
    AND (ms_played > 60000 OR (ms_played > 12000 AND reason_end = 'trackdone'))
    AND rts IS NOT NULL
    AND master_metadata_track_name IS NOT NULL
    AND master_metadata_album_artist_name IS NOT NULL
    AND master_metadata_album_album_name IS NOT NULL
)
"""

# Summary measures over a grouped `clean`, for use after SELECT <keys>,.
SUMMARY_MEASURES_SQL = """
  CAST(SUM(ms_played) AS DOUBLE) / 60000 AS total_minutes,
  CAST(SUM(ms_played) AS DOUBLE) / 60000 / 60 AS total_hours,
  CAST(SUM(ms_played) AS DOUBLE) / 60000 / 60 / 24 AS total_listening_days,
  COUNT(*) AS total_plays,
  COUNT(DISTINCT date) AS active_days,
  CAST(MAX(date) - MIN(date) + 1 AS BIGINT) AS days_covered,
  (CAST(SUM(ms_played) AS DOUBLE) / 60000) / CAST(MAX(date) - MIN(date) + 1 AS DOUBLE) AS avg_minutes_per_day,
  (CAST(SUM(ms_played) AS DOUBLE) / 60000) / CAST(COUNT(*) AS DOUBLE) AS avg_minutes_per_play,
  CAST(COUNT(*) AS DOUBLE) / CAST(MAX(date) - MIN(date) + 1 AS DOUBLE) AS avg_plays_per_day,
  COUNT(DISTINCT spotify_track_uri) AS unique_songs,
  COUNT(DISTINCT master_metadata_album_artist_name) AS unique_artists,
  COUNT(DISTINCT (master_metadata_album_artist_name, master_metadata_album_album_name)) AS unique_albums
"""

# Per-(keys, date, URI) daily song rows with first-seen names, as CTE `daily`
# appended to CLEAN_PLAYS_SQL; {keys} is a column list ending with a comma
# (or empty).
DAILY_SONG_SQL = """,
daily AS (
  SELECT {keys} date, spotify_track_uri,
    SUM(ms_played) AS ms,
    COUNT(*) AS total_num_plays,
    arg_min(master_metadata_album_artist_name,
            (raw_ts IS NOT NULL, COALESCE(raw_ts, TIMESTAMP '0001-01-01'),
             master_metadata_album_artist_name, master_metadata_track_name))
      AS master_metadata_album_artist_name,
    arg_min(master_metadata_track_name,
            (raw_ts IS NOT NULL, COALESCE(raw_ts, TIMESTAMP '0001-01-01'),
             master_metadata_album_artist_name, master_metadata_track_name))
      AS master_metadata_track_name
  FROM clean
  GROUP BY ALL
)
"""


def _keys(keys: tuple[str, ...]) -> str:
    """Key columns as a SELECT prefix: each followed by a comma."""
    return "".join(f"{k}, " for k in keys)


def _partition(keys: tuple[str, ...], more: tuple[str, ...] = ()) -> str:
    """A PARTITION BY clause over the keys (empty without keys)."""
    cols = (*keys, *more)
    return f"PARTITION BY {', '.join(cols)}" if cols else ""


def _scope(year: int | None) -> str:
    """CTE `scoped`: the clean plays, or those of one year's wrapped range."""
    where = (
        ""
        if year is None
        else f" WHERE date BETWEEN DATE '{year}-01-01' AND DATE '{year}-10-31'"
    )
    return f",\nscoped AS (SELECT * FROM clean{where})\n"


def summary_sql(keys: tuple[str, ...], wrapped: bool = False) -> str:
    """Summary measures per `keys` (all time), or per keys and year (wrapped)."""
    k = _keys(keys)
    f = " FILTER (WHERE month(date) <= 10)" if wrapped else ""
    year = "CAST(year(date) AS INTEGER) AS year, " if wrapped else ""
    covered = (
        "CAST(dayofyear(make_date(CAST(year(date) AS INTEGER), 12, 31)) AS BIGINT)"
        if wrapped
        else "CAST(MAX(date) - MIN(date) + 1 AS BIGINT)"
    )
    group = "GROUP BY ALL" if (keys or wrapped) else ""
    year_out = "year, " if wrapped else ""
    return (
        CLEAN_PLAYS_SQL
        + f""",
agg AS (
  SELECT {k}{year}
    COALESCE(CAST(SUM(ms_played){f} AS DOUBLE), 0) / 60000 AS tm,
    COUNT(*){f} AS tp,
    COUNT(DISTINCT date){f} AS ad,
    {covered} AS dc,
    COUNT(DISTINCT spotify_track_uri){f} AS us,
    COUNT(DISTINCT master_metadata_album_artist_name){f} AS ua,
    COUNT(DISTINCT (master_metadata_album_artist_name, master_metadata_album_album_name)){f} AS ual
  FROM clean {group}
)
SELECT {k}{year_out}
  tm AS total_minutes, tm / 60 AS total_hours, tm / 60 / 24 AS total_listening_days,
  tp AS total_plays, ad AS active_days, dc AS days_covered,
  tm / CAST(dc AS DOUBLE) AS avg_minutes_per_day,
  CASE WHEN tp = 0 THEN NULL ELSE tm / CAST(tp AS DOUBLE) END AS avg_minutes_per_play,
  CAST(tp AS DOUBLE) / CAST(dc AS DOUBLE) AS avg_plays_per_day,
  us AS unique_songs, ua AS unique_artists, ual AS unique_albums
FROM agg
"""
    )


def available_years_sql(keys: tuple[str, ...]) -> str:
    """Years holding plays per `keys`, with first and last year."""
    k = _keys(keys)
    p = _partition(keys)
    return (
        CLEAN_PLAYS_SQL
        + f""",
y AS (SELECT DISTINCT {k}CAST(year(ts) AS INTEGER) AS year FROM clean)
SELECT {k}year, MIN(year) OVER ({p}) AS first_year, MAX(year) OVER ({p}) AS last_year FROM y
"""
    )


def daily_plays_sql(keys: tuple[str, ...]) -> str:
    """Minutes and plays per `keys` and date, with the year as text."""
    k = _keys(keys)
    return (
        CLEAN_PLAYS_SQL
        + f"""
SELECT {k}date, CAST(SUM(ms_played) AS DOUBLE) / 60000 AS total_mins_played,
  COUNT(*) AS num_plays, CAST(year(date) AS VARCHAR) AS year
FROM clean GROUP BY ALL
"""
    )


def daily_artist_plays_sql(keys: tuple[str, ...]) -> str:
    """Minutes and plays per `keys`, date and artist."""
    k = _keys(keys)
    return (
        CLEAN_PLAYS_SQL
        + f"""
SELECT {k}date, master_metadata_album_artist_name,
  CAST(SUM(ms_played) AS DOUBLE) / 60000 AS total_mins_played, COUNT(*) AS num_plays
FROM clean GROUP BY ALL
"""
    )


def artist_totals_sql(keys: tuple[str, ...]) -> str:
    """Minutes and plays per `keys` and artist."""
    k = _keys(keys)
    return (
        CLEAN_PLAYS_SQL
        + f"""
SELECT {k}master_metadata_album_artist_name,
  CAST(SUM(ms_played) AS DOUBLE) / 60000 AS total_mins_played, COUNT(*) AS num_plays
FROM clean GROUP BY ALL
"""
    )


def top_artists_sql(keys: tuple[str, ...], n: int, year: int | None = None) -> str:
    """Top `n` artists per `keys` by exact milliseconds, ties by name."""
    k = _keys(keys)
    p = _partition(keys)
    return (
        CLEAN_PLAYS_SQL
        + _scope(year)
        + f""",
t AS (
  SELECT {k}master_metadata_album_artist_name, SUM(ms_played) AS ms, COUNT(*) AS num_plays
  FROM scoped GROUP BY ALL
),
r AS (
  SELECT *, ROW_NUMBER() OVER ({p} ORDER BY ms DESC, master_metadata_album_artist_name) AS rk
  FROM t
)
SELECT {k}CAST(rk AS INTEGER) AS rank, master_metadata_album_artist_name,
  CAST(ms AS DOUBLE) / 60000 AS total_mins_played, num_plays
FROM r WHERE rk <= {n}
"""
    )


def _daily(keys: tuple[str, ...], year: int | None) -> str:
    """The clean CTEs plus `daily`: per-day URI rows with first-seen names."""
    base = CLEAN_PLAYS_SQL + _scope(year)
    return base + DAILY_SONG_SQL.replace("FROM clean", "FROM scoped").format(keys=_keys(keys))


def daily_song_plays_sql(keys: tuple[str, ...]) -> str:
    """Per-day URI rows with first-seen names, in minutes."""
    k = _keys(keys)
    return (
        _daily(keys, None)
        + f"""
SELECT {k}date, spotify_track_uri, CAST(ms AS DOUBLE) / 60000 AS total_mins_played,
  total_num_plays, master_metadata_album_artist_name, master_metadata_track_name
FROM daily
"""
    )


def song_totals_sql(keys: tuple[str, ...]) -> str:
    """Per-URI totals with the names of the earliest logged play."""
    k = _keys(keys)
    order = (
        "(raw_ts IS NOT NULL, COALESCE(raw_ts, TIMESTAMP '0001-01-01'),"
        " master_metadata_album_artist_name, master_metadata_track_name)"
    )
    return (
        CLEAN_PLAYS_SQL
        + f"""
SELECT {k}spotify_track_uri, CAST(SUM(ms_played) AS DOUBLE) / 60000 AS total_mins_played,
  COUNT(*) AS total_num_plays,
  arg_min(master_metadata_album_artist_name, {order}) AS master_metadata_album_artist_name,
  arg_min(master_metadata_track_name, {order}) AS master_metadata_track_name
FROM clean GROUP BY ALL
"""
    )


def _names(keys: tuple[str, ...], year: int | None) -> str:
    """`daily` plus `names`: per-name sums over the daily URI rows."""
    k = _keys(keys)
    return (
        _daily(keys, year)
        + f""",
names AS (
  SELECT {k}master_metadata_album_artist_name, master_metadata_track_name,
    SUM(ms) AS ms, CAST(SUM(total_num_plays) AS BIGINT) AS total_num_plays
  FROM daily GROUP BY ALL
)
"""
    )


def song_totals_by_name_sql(keys: tuple[str, ...]) -> str:
    """Per-name totals merging URIs, from the daily URI rows."""
    k = _keys(keys)
    return (
        _names(keys, None)
        + f"""
SELECT {k}master_metadata_album_artist_name, master_metadata_track_name,
  CAST(ms AS DOUBLE) / 60000 AS total_mins_played, total_num_plays
FROM names
"""
    )


def _top_names(keys: tuple[str, ...], n: int, year: int | None) -> str:
    """`names` plus `top`: the first `n` names per `keys` by plays."""
    p = _partition(keys)
    return (
        _names(keys, year)
        + f""",
top AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER ({p} ORDER BY total_num_plays DESC,
      master_metadata_album_artist_name, master_metadata_track_name) AS rk
    FROM names
  ) WHERE rk <= {n}
)
"""
    )


def top_songs_sql(keys: tuple[str, ...], n: int) -> str:
    """Top `n` song names per `keys` by plays, ties by artist and track."""
    k = _keys(keys)
    return (
        _top_names(keys, n, None)
        + f"""
SELECT {k}CAST(rk AS INTEGER) AS rank, master_metadata_album_artist_name,
  master_metadata_track_name, CAST(ms AS DOUBLE) / 60000 AS total_mins_played, total_num_plays
FROM top
"""
    )


_DAILY_OUT = (
    "date, spotify_track_uri, CAST(ms AS DOUBLE) / 60000 AS total_mins_played, total_num_plays,"
    " master_metadata_album_artist_name, master_metadata_track_name"
)


def running_song_totals_sql(keys: tuple[str, ...]) -> str:
    """Running totals of every song name in (date, URI) order."""
    k = _keys(keys)
    p = _partition(keys, ("master_metadata_album_artist_name", "master_metadata_track_name"))
    w = f"OVER ({p} ORDER BY date, spotify_track_uri ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return (
        _daily(keys, None)
        + f"""
SELECT {k}{_DAILY_OUT},
  CAST(SUM(ms) {w} AS DOUBLE) / 60000 AS cumsum_total_mins_played,
  CAST(SUM(total_num_plays) {w} AS BIGINT) AS cumsum_num_plays
FROM daily
"""
    )


def top_songs_cumulative_sql(keys: tuple[str, ...], n: int, year: int | None = None) -> str:
    """Running totals of the top `n` song names, with their rank."""
    k = _keys(keys)
    dk = "".join(f"d.{c}, " for c in keys)
    join = " AND ".join(
        [f"d.{c} IS NOT DISTINCT FROM t.{c}" for c in keys]
        + [
            "d.master_metadata_album_artist_name = t.master_metadata_album_artist_name",
            "d.master_metadata_track_name = t.master_metadata_track_name",
        ]
    )
    p = _partition(keys, ("master_metadata_album_artist_name", "master_metadata_track_name"))
    w = f"OVER ({p} ORDER BY date, spotify_track_uri ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return (
        _top_names(keys, n, year)
        + f""",
chosen AS (
  SELECT {dk}d.date, d.spotify_track_uri, d.ms, d.total_num_plays,
    d.master_metadata_album_artist_name, d.master_metadata_track_name, t.rk
  FROM daily d JOIN top t ON {join}
)
SELECT {k}{_DAILY_OUT},
  CAST(SUM(ms) {w} AS DOUBLE) / 60000 AS cumsum_total_mins_played,
  CAST(SUM(total_num_plays) {w} AS BIGINT) AS cumsum_num_plays,
  master_metadata_album_artist_name || ' - ' || master_metadata_track_name AS song_name,
  CAST(rk AS INTEGER) AS song_rank
FROM chosen
"""
    )


def _rolling(keys: tuple[str, ...], n_days: int, year: int | None) -> str:
    """`daily` plus `rolled`: trailing `n_days` calendar-day sums per name."""
    p = _partition(keys, ("master_metadata_album_artist_name", "master_metadata_track_name"))
    w = (
        f"OVER ({p} ORDER BY date_diff('day', DATE '1970-01-01', date)"
        f" RANGE BETWEEN {n_days - 1} PRECEDING AND CURRENT ROW)"
    )
    return (
        _daily(keys, year)
        + f""",
rolled AS (
  SELECT *, SUM(ms) {w} AS cum_ms, CAST(SUM(total_num_plays) {w} AS BIGINT) AS cum_plays
  FROM daily
)
"""
    )


def rolling_song_totals_sql(keys: tuple[str, ...], n_days: int) -> str:
    """Trailing `n_days` sums of every song name on each day played."""
    k = _keys(keys)
    return (
        _rolling(keys, n_days, None)
        + f"""
SELECT {k}{_DAILY_OUT},
  CAST(cum_ms AS DOUBLE) / 60000 AS cumsum_total_mins_played, cum_plays AS cumsum_num_plays
FROM rolled
"""
    )


def hyperfixation_sql(keys: tuple[str, ...], n_days: int, year: int | None = None) -> str:
    """Peak `n_days` window minutes and plays per name, bursts of > 2 plays."""
    k = _keys(keys)
    return (
        _rolling(keys, n_days, year)
        + f"""
SELECT {k}master_metadata_album_artist_name, master_metadata_track_name,
  CAST(MAX(cum_ms) AS DOUBLE) / 60000 AS max_cumsum_total_mins_played,
  MAX(cum_plays) AS max_cumsum_num_plays
FROM rolled GROUP BY ALL
HAVING MAX(cum_plays) > 2 AND MAX(cum_ms) > 0
"""
    )


def hyperfixation_sweep_sql(keys: tuple[str, ...], max_days: int) -> str:
    """All window lengths 1..max_days by a bounded self-join on the song's days."""
    k = _keys(keys)
    dk = "".join(f"d.{c}, " for c in keys)
    same = " AND ".join(
        [f"d.{c} IS NOT DISTINCT FROM e.{c}" for c in keys]
        + [
            "d.master_metadata_album_artist_name = e.master_metadata_album_artist_name",
            "d.master_metadata_track_name = e.master_metadata_track_name",
        ]
    )
    return (
        _daily(keys, None)
        + f""",
pairs AS (
  SELECT {dk}d.master_metadata_album_artist_name, d.master_metadata_track_name,
    d.date, d.spotify_track_uri, e.ms, e.total_num_plays, d.date - e.date AS gap
  FROM daily d JOIN daily e ON {same}
    AND e.date BETWEEN d.date - {max_days - 1} AND d.date
),
windows AS (
  SELECT {k}master_metadata_album_artist_name, master_metadata_track_name, date,
    spotify_track_uri, n.n_days, SUM(ms) AS cum_ms, SUM(total_num_plays) AS cum_plays
  FROM pairs JOIN (SELECT CAST(range AS INTEGER) AS n_days FROM range(1, {max_days + 1})) n
    ON pairs.gap < n.n_days
  GROUP BY ALL
)
SELECT n_days, {k}master_metadata_album_artist_name, master_metadata_track_name,
  CAST(MAX(cum_ms) AS DOUBLE) / 60000 AS max_cumsum_total_mins_played,
  CAST(MAX(cum_plays) AS BIGINT) AS max_cumsum_num_plays
FROM windows GROUP BY ALL
HAVING MAX(cum_plays) > 2 AND MAX(cum_ms) > 0
"""
    )


def wrapped_report_sql(keys: tuple[str, ...], year: int, n: int) -> str:
    """Year-in-review row per `keys`: totals, top artists and top songs."""
    k = _keys(keys)
    p = _partition(keys)
    on = " AND ".join(f"h.{c} IS NOT DISTINCT FROM {{t}}.{c}" for c in keys)
    hk = "".join(f"h.{c}, " for c in keys)
    return (
        _names(keys, year)
        + f""",
head AS (
  SELECT {k}CAST(SUM(ms_played) AS DOUBLE) / 60000 AS total_minutes, COUNT(*) AS total_plays,
    COUNT(DISTINCT date) AS active_days, COUNT(DISTINCT spotify_track_uri) AS unique_songs,
    COUNT(DISTINCT master_metadata_album_artist_name) AS unique_artists
  FROM scoped GROUP BY ALL
),
arts AS (
  SELECT {k}list({{'master_metadata_album_artist_name': master_metadata_album_artist_name,
      'total_mins_played': CAST(ms AS DOUBLE) / 60000, 'num_plays': num_plays}} ORDER BY rk) AS top_artists
  FROM (
    SELECT *, ROW_NUMBER() OVER ({p} ORDER BY ms DESC, master_metadata_album_artist_name) AS rk
    FROM (SELECT {k}master_metadata_album_artist_name, SUM(ms_played) AS ms, COUNT(*) AS num_plays
          FROM scoped GROUP BY ALL)
  ) WHERE rk <= {n} GROUP BY ALL
),
songs AS (
  SELECT {k}list({{'master_metadata_album_artist_name': master_metadata_album_artist_name,
      'master_metadata_track_name': master_metadata_track_name,
      'total_mins_played': CAST(ms AS DOUBLE) / 60000, 'total_num_plays': total_num_plays}}
      ORDER BY rk) AS top_songs
  FROM (
    SELECT *, ROW_NUMBER() OVER ({p} ORDER BY total_num_plays DESC,
      master_metadata_album_artist_name, master_metadata_track_name) AS rk
    FROM names
  ) WHERE rk <= {n} GROUP BY ALL
)
SELECT {hk}h.total_minutes, h.total_plays, h.active_days, h.unique_songs, h.unique_artists,
  a.top_artists, s.top_songs
FROM head h
LEFT JOIN arts a ON {on.format(t="a") if keys else "TRUE"}
LEFT JOIN songs s ON {on.format(t="s") if keys else "TRUE"}
"""
    )
