"""Batch and streaming jobs, with one package per domain.

Functions named `*_job` build a `StreamJob` from sources and an output directory. Functions taking
`(spark, data_dir)` query the stored tables in `data_dir`; those whose names end in `_stream` do
so by replaying the tables through the streaming job. Tables are written under `output`, which
defaults to a new directory in `spark.checkpoint.dir`.

Each package's `check_sql` has DuckDB reference queries that give the tests exact expected results.
"""
