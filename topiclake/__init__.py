"""topiclake: analytics on partitioned message logs with PySpark.

A topic log is a DataFrame with the record envelope of a message broker
(key, value, topic, partition, offset, timestamp).  The package turns
tables and text into keyed records, publishes them to topic stores, reads
them back from remembered positions, decodes and validates payloads,
removes retried copies, audits delivery and summarizes broker metrics, all
as DataFrame transformations that Catalyst plans and Spark distributes.
"""

from topiclake.session import build_session, job_dir

__all__ = ["build_session", "job_dir"]
