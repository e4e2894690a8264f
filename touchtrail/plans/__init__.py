"""Batch jobs that read tables, apply operators and, where applicable, write output.

A job is a function of ``(spark, data_dir)`` that returns its result. Jobs that write also take an
``output`` directory, which defaults to a new directory in the session's shared workspace.
"""
