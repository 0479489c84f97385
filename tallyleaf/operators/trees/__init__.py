"""Boosted regression trees: training, storage as a table, scoring and per-row explanations."""
