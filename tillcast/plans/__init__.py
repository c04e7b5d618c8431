"""Predefined queries over a directory of tables: ``query(spark, data_dir) -> DataFrame``.

Queries that write data also accept a new ``output`` directory. If it is omitted, they use a scratch
directory under ``spark.checkpoint.dir`` that lasts until the application ends.

Where a query can be expressed in plain SQL, ``sql/<query>.sql`` provides a straightforward
reference implementation in DuckDB's dialect. The tests compare the two results.
"""
