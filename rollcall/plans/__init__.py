"""Ready-made jobs and reports.

A function of ``(spark, data_dir)`` reads its inputs from a data directory (see
:mod:`rollcall.sources.catalog`) and returns a DataFrame. If it also writes, it takes an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Unless documented otherwise, jobs skip records that have no key or a malformed payload. Each module
has a ``_sql`` counterpart with equivalent DuckDB queries; the tests compare their results.
"""
