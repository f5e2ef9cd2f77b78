"""Readers for raw listening history: tables, export archives, unpacked members."""

from tunetrail.sources.archives import (
    archive_members,
    ingest_archives,
    member_inventory,
    parse_members,
    read_archive_files,
)
from tunetrail.sources.members import ingest_members
from tunetrail.sources.tables import (
    read_audio_history,
    read_export_archives,
    read_history_members,
)
from tunetrail.sources.unified import newest_archives, newest_members, unified_history

__all__ = [
    "archive_members",
    "ingest_archives",
    "ingest_members",
    "member_inventory",
    "newest_archives",
    "newest_members",
    "parse_members",
    "read_archive_files",
    "read_audio_history",
    "read_export_archives",
    "read_history_members",
    "unified_history",
]
