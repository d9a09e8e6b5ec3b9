"""Prepare text corpora for language model training: filter, deduplicate, mix, tokenise and archive.

All operators follow these conventions:

- They read only the columns they document, so extra columns never cause name collisions.
- IDs are integers. Rows with a null ID can't be referenced and are dropped.
- Rows with the same ID are treated as duplicates. Each operator documents whether it deduplicates them.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result.
"""
