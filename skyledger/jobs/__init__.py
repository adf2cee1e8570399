"""Batch jobs that write data: ingestion, archive and list maintenance, summaries and exports."""
