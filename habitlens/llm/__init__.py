"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents. Unless its docstring says otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated, regardless of length.
- IDs may be null or duplicated. Each input row produces one output row.
- Empty input produces an empty result with the usual schema.
- Output columns overwrite input columns of the same name. No other column names are reserved.

The rest of the library does not depend on this package.
"""
