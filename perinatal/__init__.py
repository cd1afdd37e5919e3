"""Obstetric cohort feature engine on Spark.

Turns raw electronic health record extracts (deliveries, stays, flowsheets, labs,
medications, blood products, diagnoses, history) into one analysis-ready feature
row per delivery, using DataFrame operators for events relative to an anchor time.

Layout:
  sources/    declared schemas, readers, sinks and stage persistence
  functions/  column expressions: boundary date math, text-to-number parsing, code sets
  operators/  reusable anchor-relative operators (as-of joins, pivots, sequencing, doses)
  plans/      the feature jobs built from the operators, one module per clinical area
  streaming/  incremental versions of the jobs that must run as data arrives
  queries.py  one entry point per job, taking (spark, data_root)
"""

from perinatal.config import Config, DEFAULT_CONFIG

__all__ = ["Config", "DEFAULT_CONFIG"]
