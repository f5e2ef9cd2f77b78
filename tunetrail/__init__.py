"""Listening-history analytics on Spark.

Reads music-streaming history exports (ZIP archives of JSON, unpacked JSON
files or Parquet tables), cleans them into qualifying plays, and computes
the listening dashboard's tables for one listener or millions at once.
"""

__version__ = "0.1.0"
