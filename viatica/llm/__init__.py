"""Prepare a text corpus for language model training: filter, deduplicate, scan, mix, pack and archive.

This subpackage is independent of the warehouse. It uses the library's shared helpers, and nothing
else in the library depends on it. See README.md in this directory for a description of each operator.
"""
