"""Operators that prepare a text corpus for training language models.

All operators follow the same conventions. Each input row is a separate document, even if its
`doc_id` is null or duplicated. Null text is treated as empty. Extra columns are ignored regardless
of their names, and empty input produces an empty result.
"""
