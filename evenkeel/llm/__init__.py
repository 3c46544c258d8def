"""Operators for preparing language-model training data: chat formatting, search over
embeddings, language identification, tokenization, mixing, near-duplicate and repeated-passage
removal, and language-model scoring.

Each module holds one operator working on DataFrames; :mod:`evenkeel.llm.jobs` runs them over a
folder of tables.
"""
