"""Readers and writers for input tables, raw CSV directories, exports and keyed tables."""
