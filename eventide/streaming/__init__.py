"""Structured Streaming forms of the jobs: incremental result tables that survive restarts."""
