"""Spark jobs for fixed-width futures trade feeds.

The package validates 176-character trade lines, turns them into typed nested
records, keeps net quantities per client and product group and daily trade
counts per client, and publishes records, update logs, JSON snapshots and CSV
reports.  The same DataFrame transforms serve batch jobs and Structured
Streaming; all per-row work is built-in Spark expressions.
"""

__version__ = "0.1.0"
