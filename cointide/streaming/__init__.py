"""Structured Streaming jobs that incrementally update tables as rows and files arrive.

Duplicate or late quotes can arrive over a year later, so no watermark could bound the state store without dropping
rows. The jobs are therefore stateless: each micro-batch is applied idempotently to stored tables, and the checkpoint
only tracks source offsets. Together these give exactly-once results across restarts.
"""
