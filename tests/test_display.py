"""Display orders are total and match the dashboard's sort of each table."""

from tunetrail.operators import rankings, series
from tunetrail.operators.display import in_display_order
from tunetrail.plans.listener import plays as load_plays


def test_orders(spark, data_dir):
    plays = load_plays(spark, f"{data_dir}/sf0.01")
    daily = in_display_order(rankings.daily_plays(plays), "daily_plays").collect()
    assert [r.date for r in daily] == sorted(r.date for r in daily)
    artists = in_display_order(rankings.artist_totals(plays), "artist_totals").collect()
    keys = [(-r.total_mins_played, r.master_metadata_album_artist_name) for r in artists]
    assert keys == sorted(keys)
    songs = in_display_order(rankings.song_totals(plays), "song_totals").collect()
    assert [r.total_num_plays for r in songs] == sorted((r.total_num_plays for r in songs), reverse=True)
    bursts = in_display_order(series.hyperfixation_songs(plays), "hyperfixation_songs").collect()
    peaks = [r.max_cumsum_total_mins_played for r in bursts]
    assert peaks == sorted(peaks, reverse=True)
    per_user = in_display_order(rankings.top_songs(plays, ("username",)), "top_songs", ("username",)).collect()
    pairs = [(r.username or "", r["rank"]) for r in per_user]
    assert pairs == sorted(pairs)
