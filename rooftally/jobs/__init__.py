"""Batch jobs that read and write folders and tables. Each job is safe to rerun."""
