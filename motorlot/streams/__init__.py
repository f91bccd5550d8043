"""Checkpointed stream jobs.

Every job here requires a checkpoint location and writes with Spark's file
sink, whose commit log makes output exactly-once: a restarted query resumes
after its last committed micro-batch, and readers of the sink folder only
see committed files.
"""
