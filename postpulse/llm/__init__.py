"""Text corpus preprocessing for language model training.

Operators take DataFrames with a `doc_id` and a `text` column. `jobs` applies them to stored tables.
Nothing else in the library depends on this package.
"""
