"""Readers for the event log and its systems of record, loaders and result-table writers."""
