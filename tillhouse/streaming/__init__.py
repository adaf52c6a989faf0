"""Streaming jobs that incrementally update lake tables.

Duplicates and late rows can arrive at any time, so a watermark would drop data, and operator state without
one would grow unbounded. Jobs therefore keep their state in lake tables. Each micro-batch is committed
under its batch id, which makes replays idempotent.

All jobs take the same options. `max_files` limits the size of a micro-batch. By default a job processes the
available data and returns its table; with `every_seconds` it keeps running at that trigger interval.
A job restarted on the same lake resumes from its checkpoint.
"""
