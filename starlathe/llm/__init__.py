"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. All operators handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Text is never truncated.
- A null ID is a valid ID and sorts last. Rows with the same ID but different content are treated as distinct.
- Extra columns never interfere, regardless of their names. Operators that return their input rows pass extra columns
  through, but overwrite any that share a name with an output column.
- Empty input produces an empty result with the usual schema.

Intermediate results read by multiple jobs are written to the shared checkpoint directory to survive executor loss.
"""
