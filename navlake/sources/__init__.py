"""Readers for stored tables, landed payload files, CSV, queue messages and HTTP."""
