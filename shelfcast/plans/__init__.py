"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output also take an ``output_dir`` and write to fixed paths under it. If it is
omitted, they use a new directory under ``spark.checkpoint.dir`` and log its name.
"""
