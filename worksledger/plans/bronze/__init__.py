"""Bronze ingestion: audit each delivery, parse the valid ones and publish through a quality gate."""
