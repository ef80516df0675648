"""End-to-end jobs and queries that apply operators to a folder of input tables."""
