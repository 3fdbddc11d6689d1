"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take DataFrames of documents (``doc_id``, ``text``) or web pages (``page_id``, ``url``, ``html``). Operators
that add columns overwrite any input column with the same name and pass all other columns through.
"""
