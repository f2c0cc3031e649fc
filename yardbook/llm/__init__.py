"""Operators that prepare a text corpus for language model training.

Every operator takes and returns DataFrames and processes texts in full. Unless documented
otherwise, it preserves all input rows including duplicates, treats null text as empty, passes
other columns through, and overwrites any input column with the same name as an output column.
"""
