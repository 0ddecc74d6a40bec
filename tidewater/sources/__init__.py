"""Stages: staged CSV and JSON files, listing, loading and unloading."""
