"""Whole jobs over a folder of tables: one function per query, taking ``(spark, folder)``.

Each function reads the tables it needs from ``folder`` and returns the
result as a lazy DataFrame; nothing is collected.  Functions whose job also
writes files (CSV exports, JSON reports, lookup state) take the output
location from the session's checkpoint folder (``spark.checkpoint.dir``).
"""
