"""Pipelines built from the operators and models, one package per domain.

In each package, ``job`` provides entry points that take input and output paths, ``queries`` defines named queries over
a directory of Parquet tables, and ``sql`` has DuckDB reference implementations of many of those queries for the tests.
"""
