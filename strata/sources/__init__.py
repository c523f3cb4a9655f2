"""Readers and writers: warehouse tables, JSON Lines, CSV, the file ledger,
atomic snapshots and session-catalog tables."""
