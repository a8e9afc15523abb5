"""Structured Streaming versions of the jobs.

Every job is a function that takes a streaming DataFrame and the folders for
its output and checkpoint, starts a query and returns it. Outputs are written
so that a micro-batch replayed after a failure or restart overwrites its own
files instead of adding to them, and the readers in each module resolve the
written files into the job's result table.
"""
