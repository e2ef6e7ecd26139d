"""Predefined reports over the lender's tables.

Each report is a function ``(spark, tables) -> DataFrame``, where ``tables`` is the folder containing the
Parquet tables in ``schema.TABLE_SCHEMAS``. Reports that also write data take an ``output`` folder,
which defaults to a scratch folder that lasts until the application ends.

Each module has a companion ``<module>_sql`` with DuckDB SQL reference queries for the tests.
"""
