"""Structured Streaming jobs over trace tables read as streams.

Each job takes a streaming DataFrame, keeps its progress and operator state in
a checkpoint folder, writes its result to a table, and can be stopped and
started again at any point: sinks are either Spark's exactly-once file sink or
a keyed state table upserted per micro-batch with the batch id as guard.
No watermark drops late rows: the trace's late rows must still count.
"""
