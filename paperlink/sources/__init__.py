"""Readers and writers: catalog tables, tagged dumps, pair files and reports."""
