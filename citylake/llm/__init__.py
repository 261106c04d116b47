"""Operators that prepare a text corpus for training a language model.

A documents table has ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null
text is treated as empty, every row gets its own result even if its id is null or duplicated, other
columns pass through, and an output column replaces an input column of the same name. Text is never
truncated, and empty input produces empty output.
"""
