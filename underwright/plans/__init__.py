"""Batch jobs.

Each job is a function of ``(spark, data_dir)`` that reads its tables from ``data_dir`` and returns its main result.
Other settings are keyword arguments. Jobs that persist tables or reports write them to the ``output`` directory.
The ``sql`` directory contains plain SQL versions of the exact jobs, and the tests check that the results match.
"""
