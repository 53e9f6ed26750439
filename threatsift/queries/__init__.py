"""Predefined queries over an archive of deliveries.

Each query takes a SparkSession and the archive folder and returns a DataFrame. Queries that write
tables create new ones in the shared folder and return the data read back from them.

Where a query can be expressed in SQL, a constant next to it holds the equivalent DuckDB SQL, over
views named after the archive's tables. The tests check each query against this reference SQL.
"""
