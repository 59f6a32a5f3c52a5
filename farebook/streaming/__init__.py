"""Incremental Structured Streaming jobs. Each run processes all new data and then stops.

Spark may replay a micro-batch after a failure, so every job here is idempotent. State is kept in
regular tables rather than in a watermarked state store, because duplicates and corrections must
be handled no matter how late they arrive.
"""
