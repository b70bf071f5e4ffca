"""Operators that turn a crawl into training data: filter, deduplicate, score, tokenize and pack.

Each operator reads only its specified input columns, so other columns may have any name.
`queries` applies each operator to a directory of tables.
"""
