"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, operators read `doc_id` and `text` and ignore all other columns, regardless of their names.
Null text is treated as empty, and empty input produces empty output. Texts are processed whole, so task memory scales
with the longest text, but not with the size of the corpus or of any group of duplicates.
"""
