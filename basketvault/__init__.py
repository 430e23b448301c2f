"""basketvault: a Data Vault 2.0 warehouse and basket analytics for grocery orders, on Spark.

Raw grocery tables are staged with hash keys and audit columns, loaded incrementally into
hubs, links and satellites, turned into a current-state star schema, and summarised into
order, customer, cohort, affinity and ranking reports, with data-quality checks between the
layers. Every step is a DataFrame function built from Spark's own expressions.
"""

__version__ = "0.1.0"
