"""Built-in queries over the input tables.

Each query takes a SparkSession and ``sf_dir``, the directory containing the input tables, and
returns a DataFrame. Queries that run a job write its output tables to a new scratch directory and
read the result back.

Queries that can be expressed in plain SQL are followed by a ``*_SQL`` constant with a reference
implementation. It is written for DuckDB, favouring clarity over scalability, and the tests compare
the query's output against it.
"""
