"""Structured Streaming versions of the incremental jobs.

Sources are folders where input files arrive: either line-table Parquet
files (``path, line_no, line``) or raw text files. Every query keeps its
progress and state in a checkpoint folder, so stopping and starting it
again neither loses nor repeats input. ``run_until_idle`` processes what
has arrived (``availableNow``) and stops, which is also how a scheduled
incremental run uses these queries.
"""
