"""Structured Streaming versions of the transforms and the long-running jobs.

Transforms take a streaming DataFrame and return one that runs in append
mode: every result row is emitted once, when the event-time watermark says
it is final. Jobs wire sources, transforms and sinks and start queries with
a checkpoint under a caller-given folder, so a restart resumes where the
previous run stopped.
"""
