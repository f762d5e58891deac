"""Operators: lazy DataFrame transforms for building, analysing, checking and
profiling the marketplace layers."""
