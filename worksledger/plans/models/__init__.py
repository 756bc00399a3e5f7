"""Models that are trained on labelled contracts and then score all contracts."""
