"""bronzeflow: land publish/subscribe message deliveries as analytics-ready tables with Spark.

The library turns a table (or stream) of broker deliveries into "bronze" records:
it routes each delivery by its subscription's tenant allow-list, unzips zipped JSON
payloads, wraps accepted messages in a fixed seven-field envelope, keeps undeliverable
messages as dead letters with a reason, cuts batches by byte quota, row count or time,
lands records as JSON, CSV or table output with checkpointed recovery, and audits what
was landed for gaps and duplicates.

Everything is expressed as DataFrame transformations; the only Python on the data path
is a set of small Arrow UDFs for ZIP and JSON handling, which Spark has no built-in for.
"""

__all__ = ["schemas"]
