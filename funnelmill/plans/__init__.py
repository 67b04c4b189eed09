"""Batch jobs that read from and write to a data root, and can be rerun after an interruption."""
