"""Work queues for contract desk reviews and site inspections."""
