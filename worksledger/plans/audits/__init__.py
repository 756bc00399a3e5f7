"""Pre-load audits of the landing zone. They report data quality failures instead of raising."""

PASS = "PASS"
