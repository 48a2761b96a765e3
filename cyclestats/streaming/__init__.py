"""Structured Streaming versions of the trip jobs.

Trips arrive as files in a landing folder. Every job keeps its progress and state in a
checkpoint folder, so a stopped job resumes where it left off: append sinks are the
file sink (exactly-once through its commit log), and aggregate sinks write each
micro-batch's changed rows to a folder named by the batch id, which a replayed batch
overwrites. Reading an aggregate sink takes the latest row per key.
"""
