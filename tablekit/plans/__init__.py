"""Ready-made reports over the retail tables.

Each report is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding the tables as ``{base}/{name}.parquet``. Where the answer can be
stated in plain SQL, the module keeps that SQL beside the report as a constant
named ``<REPORT>_SQL``; the test suite runs it on DuckDB and compares.
"""
