"""Batch jobs that publish their outputs to folders and are safe to rerun after an interruption."""
