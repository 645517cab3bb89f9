"""Structured Streaming versions of the row-level steps and the metric aggregation.

Every stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating output: file sinks are
exactly-once, and ``foreachBatch`` writers overwrite a folder named by the
batch id, so a replayed batch rewrites the same output.
"""
