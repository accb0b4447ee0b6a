"""Operators that prepare text for training language models: language
identification, secret and personal-data scans, quality measures, near-copy
groups, chat formatting, source mixing, sharding and packing."""
