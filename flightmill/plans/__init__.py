"""Batch jobs that load and maintain the published tables and exports."""
