"""Batch jobs, composed from the operators.

Each job takes a SparkSession and ``data``, a directory of Parquet tables, and returns a DataFrame.
Jobs that also write results take ``output``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
