"""LLM training data preparation: archives, text extraction, filtering, deduplication, mixing and tokenised output.

Nothing else in the library depends on this package, and it is the only one that runs Python on the executors.
"""
