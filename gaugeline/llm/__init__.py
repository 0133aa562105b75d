"""Training corpus preparation: cleaning, deduplication, tokenization, packing and sharding.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented
otherwise, null text is treated as empty, every row is a document even if its id is null or
duplicated, and empty input produces empty output. Operators that add columns overwrite existing
columns of the same name and preserve all others.
"""
