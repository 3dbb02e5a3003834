"""Structured Streaming jobs that maintain tables incrementally.

Each job reads its source as a stream, writes its tables and checkpoints to ``target``, and returns
the stored result once it has caught up. Rerunning with the same ``target`` resumes from the last
checkpoint. Rows may arrive out of order and arbitrarily late, so no job evicts state by watermark.
"""
