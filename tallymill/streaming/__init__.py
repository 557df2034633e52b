"""Streaming jobs that incrementally update tables as files arrive in an input directory.

Every ``start_...`` function returns the running query. By default it processes the available data
and stops, which suits scheduled jobs; given an ``interval`` it keeps running. Checkpoints are
stored in the output directory, so a restart neither loses nor duplicates data.
"""
