"""Structured Streaming jobs that update tables incrementally as data arrives.

Each job has one function that starts the query and another that reads its output. Late data is
never dropped, and results do not depend on micro-batch boundaries or restarts.
"""
