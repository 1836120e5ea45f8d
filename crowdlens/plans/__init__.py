"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

A query applies the library's operators to the input tables and takes its parameters as keyword
arguments. Queries that write output use a new scratch directory and return the data read back from
it. Most queries have an independent reference implementation in a .sql file; see `definitions`.
"""
