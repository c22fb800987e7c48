"""Operators that prepare text and vectors as training data: counting, scoring, de-duplication, packing."""
