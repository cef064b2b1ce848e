"""Query plans over landed tables: each function takes (spark, folder).

``folder`` holds the landed tables as ``<name>.parquet``.  The functions
build their result with DataFrames and return it unevaluated, except where
a job must write tables (standardization, landing copies, extracts).
"""
