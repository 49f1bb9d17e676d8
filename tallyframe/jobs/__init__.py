"""Batch jobs that write their results to storage. All can be rerun or restarted after a failure."""
