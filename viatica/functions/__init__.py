"""Expressions over columns. None of them shuffles or runs a job."""
