"""Readers and writers for table stores, source files, document collections and databases."""
