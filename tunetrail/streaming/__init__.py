"""Structured Streaming jobs that keep listening tables current.

Raw records arrive late and out of order (offline plays sync weeks after
they happen), and no result may drop them, so no job sets a watermark:
aggregation state is kept for every key, which is exactly the size of the
result table.  Progress and state live in the checkpoint folder, so a
restarted job resumes where it stopped without losing or doubling rows.
"""
