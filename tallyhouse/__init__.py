"""Data quality and retail-logistics analytics on Apache Spark.

Raw inventory, sales and customer feedback are cleaned, joined into one sale-level truth table and
analysed for losses, slow deliveries, unlisted products, low-NPS overstock and stale stock counts.
"""

__version__ = "0.2.0"
