"""Batch and streaming readers for Parquet tables and CSV exports."""
