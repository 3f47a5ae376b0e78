"""Structured Streaming jobs. Each stores its tables and checkpoint in a lake and resumes from them.

These jobs never drop late data: backfills arrive weeks after their event time, so there are no
watermarks. Spark's state store therefore holds only aggregates per day, window or location. State per
location-hour or per object is kept in day-partitioned tables. Each micro-batch scans the keys of the
affected days, and shuffles and writes only the rows that match its own keys.
"""
