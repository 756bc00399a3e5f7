"""Warehouse table definitions, grouped by layer."""

from worksledger.sources.warehouse import Table

BRONZE = "01-bronze"
SILVER = "02-silver"
VALIDATION = "04-validation"

# Bronze: typed rows that follow the source schema, with lineage.
CONTRACT_RECORDS = Table(BRONZE, "contract_records")
FLOOD_COMPONENTS = Table(BRONZE, "flood_components")
PLACE_MASTER = Table(BRONZE, "place_master")
POPULATION_COUNTS = Table(BRONZE, "population_counts")
BOUNDARY_SHAPES = Table(BRONZE, "boundary_shapes")

# Silver: conformed rows, each table with one unique key.
PLACES = Table(SILVER, "places")
POPULATION = Table(SILVER, "population")
BOUNDARIES = Table(SILVER, "boundaries")
PROJECTS = Table(SILVER, "projects")
CURRENT_CONTRACTS = Table(SILVER, "current_contracts")

# Logs, shared by full and sample runs.
QUALITY_LOG = Table(VALIDATION, "dq_results")
REJECTIONS = Table(VALIDATION, "refused_deliveries")
