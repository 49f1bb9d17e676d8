"""Web archives (ISO 28500): reading and writing records, and deriving metadata and text."""
