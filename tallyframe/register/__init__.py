"""Transforms for the hero register (name, categories and measurements per entry) and powers."""
