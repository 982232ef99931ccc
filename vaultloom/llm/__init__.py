"""Text preprocessing for language model training: deduplication, decontamination, scoring, tokenization and archiving.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and return it with
additional columns. Each row is treated as a separate document, even if its id is null or duplicated. Other columns
pass through unchanged, except that an output column replaces an input column of the same name.
"""
