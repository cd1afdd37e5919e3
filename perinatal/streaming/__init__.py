"""Incremental (Structured Streaming) versions of jobs that run as data arrives."""
