"""Batch jobs, organised by domain.

In each package, the jobs take and return DataFrames, ``queries`` runs them on a directory of input tables, and
``sql`` provides the reference SQL that the tests compare their results against.
"""
