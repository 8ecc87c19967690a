"""Tables that Structured Streaming updates incrementally as bronze status events arrive.

Events can arrive weeks late and still change a result, so no stream uses a watermark. Spark's
state store holds only state bounded by the number of sources or time windows. State that grows
with the log is stored in date-partitioned tables, and each batch reads only affected partitions.
"""
