"""stratalink: layered ingestion and record linkage on Spark.

Delivered delimited files become raw, trusted and delivery tables; records are
linked on normalised names and tax ids; results are published to Parquet and
the catalog, as full refreshes or incrementally.
"""
