"""Table-level jobs: each reads the shop's tables from a folder and returns a result.

Every job function takes ``(spark, tables_dir)`` and composes the operators of
:mod:`shopcast.operators`.  Nothing runs until the returned DataFrame is used.
"""
