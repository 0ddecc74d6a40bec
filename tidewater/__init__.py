"""tidewater: ELT and analytics jobs on Spark DataFrames.

The library loads staged CSV and JSON files under an error policy, flattens
and normalises JSON documents, captures and merges row changes, reads tables
as they stood at an earlier version, and keeps a star schema and its marts
current, in batch and with Structured Streaming.
"""

__version__ = "0.1.0"
