"""Batch jobs over the four log families: text lines, votes, upserts and
transactions, plus input-quality reports across them."""
