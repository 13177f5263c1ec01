"""Prepare a text corpus for language-model training: filter, deduplicate, mix and encode it.

Nothing else in the library imports this subpackage.
"""
