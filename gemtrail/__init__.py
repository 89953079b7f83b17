"""gemtrail: clickstream analytics for a jewellery web shop, built on Spark.

The package turns tracked shop events, crawled product pages and address
location data into a star schema (staging views, seven dimensions and an
order fact) and answers revenue questions over it.  Every job is a
DataFrame transformation; I/O stays at the edges in ``gemtrail.sources``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
