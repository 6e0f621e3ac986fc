"""Batch jobs that connect operators to storage and are safe to rerun after an interruption."""
