"""Scratch storage for intermediate results and versioned tables for job output."""
