"""Batch jobs that write tables, files or topics. Each is safe to rerun after an interruption."""
