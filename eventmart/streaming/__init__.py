"""Structured Streaming jobs over arriving event lines.

Every stream keeps its progress in a checkpoint folder, so a stopped query
restarted on the same checkpoint resumes exactly where it left off. Sinks are
either Spark's exactly-once file sink or ``foreachBatch`` writers that are
idempotent per micro-batch (a replayed batch changes nothing), which is what
makes a restart after a failure safe.
"""
