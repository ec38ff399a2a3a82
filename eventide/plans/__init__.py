"""Job recipes over captured feeds: each function reads tables from a folder,
runs the operators and returns the result DataFrame (writing sinks where the job
has them)."""
