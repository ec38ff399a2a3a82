"""Structured Streaming forms of the jobs: feed sources, copy removal, running a
query until its input is drained, and the stateful pattern and dwell operators."""
