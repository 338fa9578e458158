"""Text operators for preparing training corpora: scoring, filtering, de-duplication, packing.

Every operator takes and returns DataFrames. Rows with a null id or text are ordinary rows
(a null text counts as empty), repeated rows are each answered, an empty table gives an empty
result, and columns that an operator does not name are ignored or, in filters, kept as they are.
"""
