"""Text corpus preparation for language-model training: filtering, deduplication, mixing and sharding.

Every operator takes a DataFrame with `doc_id` and `text`; other columns are ignored or passed through. Null text is
treated as empty, and empty input produces an empty result. Nothing else in gustline depends on this package.
"""
