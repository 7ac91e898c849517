"""Operators that turn a corpus of documents into training data: quality
scoring, deduplication, mixing, packing and licence scans."""
