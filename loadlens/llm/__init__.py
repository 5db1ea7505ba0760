"""Training-data operators: cleaning, deduplicating, mixing, packing and searching text corpora."""
