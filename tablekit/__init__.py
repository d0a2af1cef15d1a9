"""tablekit: composable PySpark DataFrame operators for everyday warehouse work.

Every operator is a plain function from DataFrames (and column names) to a
DataFrame, so it composes with ``df.transform`` and stays lazy: Spark's
optimizer sees the whole plan, pushes filters and projections into the scans
and picks join strategies at run time.

Sub-packages:

* ``sources``   - table loading, landed text files (CSV / JSON lines), event-feed decoding
* ``functions`` - column expressions (strict JSON fields, ISO timestamps, safe division ...)
* ``operators`` - joins, aggregates, ranking, windows, quality, merge/CDC/SCD, skew tools
* ``streaming`` - Structured Streaming sources, windowed counts and sinks
* ``plans``     - ready-made reports over the retail tables, one function per report
"""

__version__ = "0.1.0"
