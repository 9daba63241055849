"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch. Sinks are written once per batch id: a
retried batch finds its output committed, or writes a fresh attempt folder
that replaces an uncommitted one for readers. Nothing is overwritten.
"""
