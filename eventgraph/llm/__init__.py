"""Operators that prepare a text corpus for training language models.

All operators follow the same conventions. Null text is treated as an empty string, and texts are
always processed in full. Empty input produces empty output. Operators that add columns preserve
every input row, including duplicates, along with its other columns. An added column overwrites an
input column of the same name; no other column names are reserved.
"""
