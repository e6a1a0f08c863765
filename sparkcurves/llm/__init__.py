"""Operators that turn raw text into training data for language models.

Cleaning: ``extraction``, ``quality``, ``toxicity``, ``boilerplate``, ``repeats`` and ``jaccard``.
Tokens: ``bpe``, ``token_counts``, ``mixing``, ``packing`` and ``shards``. Vectors: ``neighbours``
and ``vector_codes``. ``jobs`` applies each of them to a directory of tables. Nothing else in the
library depends on this subpackage.
"""
