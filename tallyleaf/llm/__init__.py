"""Operators that turn a web-scale text corpus into training data.

Input documents are a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty and empty input produces empty output. Extra columns,
regardless of name, are ignored by reporting operators and preserved by filtering operators.
"""
