"""Operators that turn a table of documents into training data for language models.

Each module holds one operator with a general interface over DataFrames; ``queries`` applies them
to a folder of tables. Documents are rows with at least ``doc_id`` and ``text``; further columns
are ignored or passed on as each operator states.
"""
