"""starmill: a Spark-native loader for dimensional sales warehouses.

Landing files become a typed Bronze snapshot, an append-only Silver history
with data-quality checks and quarantine, and a Gold star schema made of a
calendar, type-2 slowly changing dimensions, an idempotent sales fact and a
late-arriving-key bridge.  Every step is a DataFrame transformation, so the
same code serves a nightly incremental run and a bulk replay of history.
"""

__version__ = "0.1.0"
