"""Operators that turn a raw text corpus into training data: language
identification, toxicity scoring, near-duplicate removal, packing, sharding,
tokenisation, vector search, URL filtering and web archives.

Every operator takes DataFrames and returns one; nothing outside this package
imports it.
"""
