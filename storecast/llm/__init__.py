"""Preparation of text corpora: tokenising, cleaning, deduplicating, scoring, packing and archiving documents."""
