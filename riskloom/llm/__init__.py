"""Prepare LLM training data from raw text: extract, filter, deduplicate, mix and tokenize."""
