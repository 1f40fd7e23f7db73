"""Scans of captured pages, list files, ledgers, lead CSV files and the result store; and the writers."""
