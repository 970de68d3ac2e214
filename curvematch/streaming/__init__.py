"""Streaming jobs over incoming files. Each returns a started query that resumes from its checkpoint on restart.

Immutable rows go to Spark's exactly-once file sink. Running aggregates are kept in the state store, and each
micro-batch upserts its changed keys into a table. Late data is always accepted, so state is never evicted.
"""
