"""Operators that prepare text for training language models: cleaning, deduplication,
decontamination, classification, mixing and formatting of large document tables."""
