"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables described in :mod:`reelkin.sources.tables`. Any data a query
writes goes to a new working directory. Each module has a companion ``*_sql`` module with equivalent
DuckDB queries; the tests compare their results.
"""
