"""Operators for preparing text corpora: deduplication, scanning, classification and tokenization.

Each module holds one operator with its own interface; ``queries`` holds the
ready-made jobs that apply them, with production parameters, to a table folder.
"""
