"""The jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the line tables (``trip_lines.parquet``,
``pair_lines.parquet``, ``employee_lines.parquet``,
``department_lines.parquet``, ``matrix_lines.parquet``,
``adjacency_lines.parquet``). Jobs that also write files (text output,
rejects, stored state) put them under ``out_dir``, by default a fresh
folder below the session's shared folder (``spark.checkpoint.dir``).
"""
