"""Preparing text corpora for language-model training: dedup, scans, scoring, mixing and packing.

Nothing else in the library imports this package.
"""
