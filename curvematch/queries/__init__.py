"""Predefined queries over a data folder. Each takes `(spark, folder)` and returns a DataFrame.

Queries that write tables use scratch space. Most have a matching `..._SQL` constant with a brute-force
reference implementation in DuckDB SQL; the tests compare the two results.
"""
