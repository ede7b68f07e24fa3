"""Structured Streaming versions of the incremental jobs.

Each job reads its input table as a file stream, keeps its running state in Spark's state
store under a checkpoint in the shared folder, and writes every micro-batch's changes to a
folder named by the batch id, so a replayed batch overwrites its own output and a restart
resumes exactly where the checkpoint left off.
"""
