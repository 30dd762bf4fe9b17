"""Whole jobs: the order-item report, its stage load, and the audits and rollups built on it."""
