"""Structured Streaming versions of the payment, ring and session jobs.

Each job reads files as they land in a folder, keeps its progress and state in a checkpoint
folder, and runs with an ``availableNow`` trigger: it consumes what is there, in as many
micro-batches as the source limits allow, then stops.  Run again, it resumes from the
checkpoint and only reads new files.
"""
