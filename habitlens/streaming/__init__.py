"""Structured Streaming jobs that incrementally maintain stored results.

Each result matches its batch equivalent regardless of arrival order, batching or restarts.

Jobs persist state in their own tables instead of Spark's state store. Arbitrarily late data is
accepted, so no watermark could evict that state. Stateful queries also run without adaptive query
execution (AQE), which is needed to handle skewed join keys within a micro-batch.
"""
