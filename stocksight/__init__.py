"""stocksight: store inventory analytics on Spark.

Daily point-of-sale stock records are typed, deduplicated, enriched with
master data and modelled into a star schema and a reporting mart that tells,
per store, item and day, how many days of stock are left, how much to order
and whether the position is critical, normal or in excess.
"""

__version__ = "0.1.0"
