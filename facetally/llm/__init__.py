"""Preparing text for language-model training: filtering, deduplication, tagging and packing.

Every operator is a function from a DataFrame to a DataFrame. Work on single texts runs in
Arrow batches inside tasks; grouping, joining and ranking are Spark operations.
"""
