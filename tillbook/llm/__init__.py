"""Text preprocessing for language-model training: extraction, filtering, deduplication, tokenisation and sharding.

The operators take DataFrames with the columns `doc_id` (an integer) and `text`. Both may contain nulls and duplicates.
`tillbook.llm.jobs` applies them to the tables in a source directory. Nothing else in Tillbook depends on this package.
"""
