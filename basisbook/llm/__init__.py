"""LLM training data preparation: filtering, deduplication, data mixing and tokenization."""
