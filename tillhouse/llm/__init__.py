"""Text corpus preparation for language-model training: archives, filtering, deduplication, tokenisation and packing."""
