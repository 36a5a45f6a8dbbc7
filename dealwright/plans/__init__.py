"""Runnable jobs: each reads its tables from a directory, applies operators and returns the result.

A job is a function taking ``(spark, data_dir)`` in one of the ``jobs`` modules. Jobs that write
tables also take ``output_dir``. Jobs that can be expressed in SQL have a reference query of the
same name in their package, and the tests check the job's output against it.
"""
