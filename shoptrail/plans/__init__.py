"""Batch jobs: the six daily stages, their orchestration and incremental merges."""
