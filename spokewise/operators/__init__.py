"""Reusable relational operators: ordered deduplication, bounded broadcast, upsert."""
