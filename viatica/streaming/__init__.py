"""Streaming jobs that update tables incrementally as documents arrive.

Documents can arrive months late and must not be dropped, so no job sets a watermark. State is kept
in the output tables rather than in executor memory. Every job returns its started query, resumes
from its checkpoint on restart, and produces the same result regardless of micro-batch boundaries.
"""
