"""DataFrame operators: the incremental extract, the lookup joins and the durations."""
