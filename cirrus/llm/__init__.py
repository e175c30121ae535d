"""Operators that prepare text for training language models: filters, dedup, mixing, formats."""
