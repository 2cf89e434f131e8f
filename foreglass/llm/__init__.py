"""Text preprocessing for LLM training: filtering, deduplication, clustering, pseudonymisation and tokenisation.

Operators on embeddings and conversations document their own input schemas. All others take a DataFrame with an integer
``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and texts are never truncated;
- every input row gets its own result, including duplicate rows and rows with a null id;
- empty input produces an empty result with the usual schema;
- other columns are never read, regardless of their names. Operators that return documents pass them through unchanged.
"""
