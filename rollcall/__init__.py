"""Keyed changelogs on Spark: tables, joins and aggregations with delete propagation."""
