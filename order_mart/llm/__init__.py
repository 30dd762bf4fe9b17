"""Preparing text for language-model training: quality, secrets, decontamination, dedup, scoring, packing."""
