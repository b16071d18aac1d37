"""Runnable jobs. Each takes a SparkSession and the folder containing the input tables, and returns its result.

Jobs that write output also take a ``target`` folder. Rerun a job with the same target to resume or update its output.
Without a target, it writes to a scratch folder on shared storage that exists for the lifetime of the application.
"""
