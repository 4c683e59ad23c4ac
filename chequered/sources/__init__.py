"""Readers and writers for raw source files, stored tables and reports."""
