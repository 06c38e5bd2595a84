"""cratedig: a record-catalog analytics engine on PySpark.

Stored crawl responses (listing, master and release pages) are parsed, cleaned
and loaded insert-if-absent into a fifteen-table catalog; reports, data-quality
checks and k-means clustering run over that catalog as Spark jobs.
"""

__all__ = ["session", "schemas"]
