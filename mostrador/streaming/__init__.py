"""Structured Streaming jobs that update published tables as source files arrive.

Rows reach the database days or weeks late and must still be included, so no job sets a watermark.
All state is held in order-independent aggregates, so the final tables are the same regardless of
batching, and each task can partially aggregate hot keys before the shuffle.
"""
