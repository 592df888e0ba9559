"""Corpus preprocessing for language model training.

Operators take a DataFrame of documents with the columns `doc_id` and `text`. Unless documented
otherwise, they all follow these conventions:

- Words are delimited by ASCII whitespace.
- Null text is treated as empty, and text is never truncated.
- Every input row produces a result, including duplicate rows and rows with a null ID.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect results. Operators that pass input columns through overwrite any that
  share a name with an output column; other operators ignore extra columns.

Nothing else in Barloom imports this package.
"""
