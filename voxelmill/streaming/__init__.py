"""Structured Streaming jobs that update their output incrementally as scans arrive.

Each job keeps its checkpoint inside its output folder and commits every micro-batch as one table load.
Restarting a job on the same folder resumes from the checkpoint, without data loss or duplicates.
"""
