"""Layered warehouse loading on Spark.

Landed CRM and ERP feeds become typed raw (bronze) tables, bad lines are set
aside with a reason, and a cleaned (silver) customer table keeps the newest
version of every customer with trimmed names and decoded codes.  Every step is
a DataFrame transformation built from Spark's own expressions, so the same
code runs on a laptop or a cluster.
"""

from layerhouse.specs import FEEDS, TABLES, TableSpec, feed_spec, table_spec

__all__ = ["FEEDS", "TABLES", "TableSpec", "feed_spec", "table_spec"]
