"""fleetscope: Spark-native analytics over database fleet telemetry.

Session samples, cumulative counters, latency histograms, statement history,
recorded plans, space catalogs, logs and an account ledger are turned into
activity profiles, blocking chains, rates, heat maps, rankings, capacity
reports, audits and monthly marts.  Every operator is a function from
DataFrames to a DataFrame built with the public PySpark API, so Catalyst
plans it and the work runs distributed.
"""

__version__ = "0.1.0"
