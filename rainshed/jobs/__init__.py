"""Batch jobs that write to a lake. Each is idempotent and safe to rerun after an interruption."""
