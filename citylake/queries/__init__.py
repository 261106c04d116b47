"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of landed tables.

Queries that write tables use a scratch lake in the cluster's shared folder. Each module has a
matching ``*_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""
