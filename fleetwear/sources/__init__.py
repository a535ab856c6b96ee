"""Readers and writers: input tables, raw text lines, saved model bundles and report tables."""
