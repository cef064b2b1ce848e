"""Pure DataFrame operators: DataFrames and specs in, DataFrames out.

Operators do no I/O and take the clock (``now``) and batch ids as
arguments, so the same operator serves a nightly run and a bulk replay.
"""
