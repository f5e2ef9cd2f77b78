"""Runnable jobs: each reads the tables under a folder and returns its result.

Every job takes `(spark, tables_dir)`; jobs whose purpose is to maintain a
table write it under the session's shared checkpoint folder and return the
written table.
"""
