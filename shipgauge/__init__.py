"""Software-delivery analytics on Spark.

Shipgauge turns polled deployments, pull requests and incident issues into tables, and derives
deployment frequency, lead time for changes, change failure rate and time to restore from them.
"""

__version__ = "0.1.0"
