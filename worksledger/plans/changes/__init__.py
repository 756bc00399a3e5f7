"""Change tracking for contracts, places and boundaries across deliveries."""
