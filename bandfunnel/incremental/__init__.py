"""Incrementally maintained tables. Loads are idempotent, so reapplying one has no effect."""
