"""Preparation of training text: filtering, deduplication, mixing, encoding.

Nothing outside this subpackage imports it.
"""
