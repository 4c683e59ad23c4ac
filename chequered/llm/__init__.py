"""Text corpus preparation for language-model training: scans, filters, deduplication and mixing.

Nothing else in the library depends on this package.
"""
