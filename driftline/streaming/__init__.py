"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job monitors an input table's directory, processes the available files and returns its result.
When rerun with the same ``output_dir``, it resumes from its checkpoint; with an ``interval``, it
runs continuously. Late data is never dropped, so results do not depend on arrival order,
micro-batch boundaries or restarts.
"""
