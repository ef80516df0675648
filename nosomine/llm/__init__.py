"""Prepare text for training language models: extract, filter, deduplicate, mix and tokenize.

Unless documented otherwise, operators preserve all input rows (including duplicates) and columns,
and add new columns. An output column overwrites any input column of the same name; no other names
are reserved. Null text is treated as empty, and an empty input produces an empty result.

Nothing else in the library depends on this package.
"""
