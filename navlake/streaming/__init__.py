"""Incremental jobs on Structured Streaming.

Each reads its input as a file stream, processes whatever has arrived
(``availableNow``), and keeps its result as a bucketed table updated per
micro-batch. Progress lives in the checkpoint, so a restart resumes
without loss; every per-batch write is idempotent, so a batch replayed
after a failure changes nothing.
"""
