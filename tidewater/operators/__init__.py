"""Reusable transformations: history, merge, consumers, DML, keys, flatten."""
