"""Export members that listeners unpacked before upload.

Each row holds one JSON file of an export as text.  The same member-name
rule as for archives selects audio history, here applied to the end of the
file's path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetrail.sources.archives import parse_members

# A member path holds audio history when it ends with the export folder, the
# audio file prefix, a file name without '/' and the '.json' extension
# (case-sensitive).
AUDIO_PATH_PATTERN = r"Spotify Extended Streaming History/Streaming_History_Audio_[^/]*\.json$"


def is_audio_path(path: Column) -> Column:
    """The member-path rule for audio history."""
    return path.rlike(AUDIO_PATH_PATTERN)


def ingest_members(
    members: DataFrame,
    path_col: str = "member_path",
    body_col: str = "body",
    carry: Sequence[str] = ("member_path", "account_id"),
) -> DataFrame:
    """Raw playback records of the audio members among unpacked files.

    Output: `carry` columns, the 21 raw fields and `mins_played`.  Repeats
    and every export of an account are kept; a body that is not a JSON
    array fails the job.
    """
    chosen = members.where(is_audio_path(F.col(path_col)))
    return parse_members(chosen, body_col, carry)
