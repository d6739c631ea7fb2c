"""Batch jobs: each reads its inputs, composes operators, stores its output and returns it.

A job is called as ``job(spark, source, **options)``. ``source`` is a directory of Parquet tables or
an ``Inputs`` that lists raw files. Jobs that write results take ``output``; without it they
write to a new directory under ``spark.checkpoint.dir``.
"""
