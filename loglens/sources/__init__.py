"""Readers of the log tables, raw text logs and stored reports."""
