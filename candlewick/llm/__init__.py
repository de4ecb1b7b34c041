"""Text preprocessing for language-model training: filtering, deduplication, formatting, encoding.

Operators take and return DataFrames. ``queries`` applies each of them to a data directory. Nothing
else in the library depends on this package.
"""
