"""Batch jobs that combine an operator with quarantine handling, storage and console output."""
