"""Readers for tables, text files, result logs and topics."""
