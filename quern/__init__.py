"""quern: batch analytics on Spark for line-oriented text data.

The library turns raw comma-separated text (taxi trips, keyed readings,
employees and departments, coordinate-format matrices, adjacency lists)
into typed DataFrames, and runs the jobs built on them as Spark plans:
bucketed and keyed means, exact and approximate quantiles, an equi-join
that survives skewed keys, tiling and addition of sparse matrices as dense
blocks, and grouping of graph vertices by minimum-label propagation.

Subpackages:

- ``functions``: column expressions shared by the readers and jobs.
- ``sources``: readers for line tables and raw text, with rejected lines kept.
- ``sinks``: text writers for the jobs' output formats.
- ``operators``: DataFrame-to-DataFrame operators (aggregates, joins,
  blocks, label propagation, versioned state tables).
- ``plans``: the whole jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
