"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`, and share
these conventions:

- Each text is loaded in full. A task needs memory of up to 100 times the size of the longest text.
- Null text is treated as an empty string, and empty input produces empty output.
- Rows with the same doc_id and text are one document and get the same result. Rows that share only
  the ID are distinct documents. A null doc_id sorts last.
- Added columns overwrite existing columns of the same name. All other columns pass through.

The rest of the library does not depend on this package.
"""
