"""Preparing text corpora for training language models.

Each module holds one operator over a table of texts and its general
interface; ``queries`` applies them to whole corpus folders. Nothing else in
the library depends on this subpackage.
"""
