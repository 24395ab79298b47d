"""School data analytics on Spark.

Merges and cleans per-school student and staff exports, conforms student
records to standard enrollment and demographics layouts, and builds a
benchmark-test dashboard that sets fall, winter and spring scores beside
typical and tiered growth goals. Every job is a DataFrame plan; see
``schoolpulse.jobs`` for the catalogue of runnable jobs.
"""

__version__ = "0.1.0"
