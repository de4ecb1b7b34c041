"""Predefined queries over a data directory.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame; ``sources.tables`` lists
the tables in a data directory. Queries that write data take an ``output`` directory, which defaults
to a new one in the shared scratch space. The ``*_sql`` modules define the same results in DuckDB
SQL, as an independent reference implementation for the tests.
"""
