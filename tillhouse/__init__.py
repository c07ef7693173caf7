"""tillhouse: a Spark-native retail sales warehouse.

Daily till files from the stores land in a folder in three CSV dialects and as
Parquet.  tillhouse validates them, normalises every line to one canonical
schema, drops resent lines, fingerprints the result and publishes it as a lake
partitioned by year, month and store.  On top of the lake it builds a star
schema, joins sales to the product versions and list prices in force on each
day, reports revenue, reconciles monthly revenue with the finance ledger and
audits files and partitions.  Every job is a DataFrame plan; nothing is
collected to the driver except small summaries.
"""

__all__ = ["schema"]
