"""Text corpus preprocessing for language-model training.

Text operators take a DataFrame with an integer `doc_id` column and a `text` column. Nothing else
in the library depends on this package.
"""
