"""Jobs that turn raw documents, pages and vectors into training data.

Each module holds one operator with its own general interface; ``jobs`` holds
the ready-made runs over the tables of a data folder. Nothing outside this
subpackage imports it.
"""
