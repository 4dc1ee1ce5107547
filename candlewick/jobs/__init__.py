"""Batch jobs. Each takes input and output locations and returns the data it wrote.

Jobs are safe to rerun, including after an interruption. They never modify their input, and write
rejected records to a sibling table, ``<output>_rejected``.
"""
