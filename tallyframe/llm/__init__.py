"""Prepare text corpora for language model training.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as empty, and text is never truncated. Invalid UTF-8 bytes are decoded as
  the Unicode replacement character.
- Unused columns pass through unchanged. An input column with the same name as an output column is
  overwritten.
- Empty input produces an empty result with the usual schema.
- Offsets are zero-based and end-exclusive, and are measured in code points or words.
"""
