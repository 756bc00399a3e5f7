"""End-to-end pipeline runs, from the landing zone to the quality log."""
