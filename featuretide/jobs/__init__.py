"""Idempotent batch jobs that write message logs and tables."""
