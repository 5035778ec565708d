"""Named jobs. Each is a function of ``(spark, data_dir)`` returning a DataFrame.

Jobs with a precise result carry a DuckDB statement of that result next to them, as a
``*_SQL`` constant over views named like the tables.
"""
