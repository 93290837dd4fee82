"""Structured Streaming versions of the jobs: the same column logic on live input.

Streams read the tables' folders with their declared schema (a file source;
a message-bus source plugs in the same way), keep their progress in a
checkpoint folder, and write through `foreachBatch` sinks that are idempotent
per batch id, so a restart after a failure never writes a batch twice.
"""
