"""Text-corpus preparation for language models: cleaning, deduplication, counting, packing and search."""
