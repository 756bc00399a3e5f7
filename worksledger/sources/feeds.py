"""Record paths, required fields and type conversions for the two paginated feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksledger.functions import as_column
from worksledger.functions.casts import (
    parse_iso_date,
    parse_us_date,
    to_double,
    to_int,
    to_long,
    to_money,
    to_percent,
)
from worksledger.functions.documents import member, quote_fractions, text_member
from worksledger.functions.text import empty_to_null
from worksledger.operators.frames import with_computed, with_document
from worksledger.operators.joins import join_deliveries
from worksledger.sources.json_lists import split_json_list


@dataclass(frozen=True)
class Field:
    """Mapping from a required record key, nested at most one level deep, to its Bronze column."""

    path: str
    column: str
    convert: Callable[[Column], Column] = as_column

    @property
    def holder(self) -> str:
        """The key of the field's parent object; empty for a top-level field."""
        return self.path.rpartition(".")[0]

    @property
    def key(self) -> str:
        return self.path.rpartition(".")[2]

    @property
    def is_text(self) -> bool:
        return self.convert in (as_column, F.trim)

    def text(self) -> Column:
        """Return the field's raw string column from the output of ``with_field_texts``."""
        return F.col(f"texts.{self.path}")


@dataclass(frozen=True)
class Feed:
    """A feed's layout. If ``id_key`` is None, the ID field name comes from each batch's layer metadata."""

    kind: str
    records_path: str
    objects: tuple[str, ...]
    id_holder: str
    id_key: str | None
    fields: tuple[Field, ...]

    def required_keys(self, parent_key: str = "") -> list[str]:
        """Return the required keys of a record or one of its nested ``objects``."""
        field_keys = [field.key for field in self.fields if field.holder == parent_key]
        return field_keys if parent_key else [*field_keys, *self.objects]

    def text_schema(self, parent_key: str = "") -> str:
        """Return the DDL schema of a record or one of its nested ``objects``, with all leaf fields as strings."""
        keys = self.required_keys(parent_key)
        types = [
            self.text_schema(key) if key in self.objects else "string" for key in keys
        ]
        return f"struct<{', '.join(f'{key}: {data_type}' for key, data_type in zip(keys, types))}>"


# The primary feed. Its "province" field actually holds the name of a district engineering office.
CONTRACTS = Feed(
    kind="contracts",
    records_path="$.data.data",
    objects=("location",),
    id_holder="",
    id_key="contractId",
    fields=(
        Field("contractId", "contract_id", F.trim),
        Field("description", "description"),
        Field("category", "category"),
        Field("status", "status"),
        Field("budget", "reported_budget", to_money),
        Field("amountPaid", "amount_paid", to_money),
        Field("progress", "progress", to_percent),
        Field("infraYear", "infra_year", to_int),
        Field("programName", "program_name"),
        Field("sourceOfFunds", "source_of_funds"),
        Field("contractor", "contractor"),
        Field("startDate", "start_date", parse_iso_date),
        Field("completionDate", "completion_date", parse_iso_date),
        Field("location.region", "reported_region"),
        Field("location.province", "deo"),
        Field("latitude", "latitude", to_double),
        Field("longitude", "longitude", to_double),
    ),
)

# The flood-control map layer: GeoJSON point features, several per contract.
FLOOD = Feed(
    kind="flood",
    records_path="$.features",
    objects=("geometry", "properties"),
    id_holder="properties",
    id_key=None,
    fields=(
        Field("properties.ContractID", "contract_id", F.trim),
        Field("properties.ProjectID", "project_id"),
        Field("properties.ProjectComponentID", "project_component_id"),
        Field("properties.ProjectDescription", "description"),
        Field("properties.infra_type", "infra_type"),
        Field("properties.TypeofWork", "type_of_work"),
        Field("properties.Region", "reported_region"),
        Field("properties.Province", "reported_province"),
        Field("properties.Municipality", "reported_municipality"),
        Field("properties.DistrictEngineeringOffice", "deo"),
        Field("properties.ABC", "abc", to_money),
        Field("properties.ContractCost", "contract_cost", to_money),
        Field("properties.InfraYear", "infra_year", to_int),
        Field("properties.StartDate", "start_date", parse_us_date),
        Field("properties.CompletionDateActual", "completion_date", parse_us_date),
        Field("properties.Contractor", "contractor"),
        Field("properties.Latitude", "latitude", to_double),
        Field("properties.Longitude", "longitude", to_double),
    ),
)

FEEDS = (CONTRACTS, FLOOD)


def layer_id_key() -> Column:
    """Extract the ID property name from a batch's layer metadata, parsed into ``document``."""
    return text_member("document", "$.objectIdField")


def with_id_key(pages: DataFrame, batches: DataFrame, feed: Feed) -> DataFrame:
    """Add ``id_key``, the name of the record ID field, or null if the batch doesn't specify one."""
    if feed.id_key:
        return pages.withColumn("id_key", F.lit(feed.id_key))
    id_keys = with_document(batches, "layer_metadata").select(
        "run_id", empty_to_null(layer_id_key()).alias("id_key")
    )
    return join_deliveries(pages, id_keys, "run_id", batches.count(), "left")


def body_with_quoted_numbers(feed: Feed) -> Column:
    """Return the page body with fractional numbers quoted in ID and text fields. Requires an ``id_key`` column."""
    text_keys = "|".join(field.key for field in feed.fields if field.is_text)
    key_pattern = F.concat(
        F.lit(rf'"(?:{text_keys}|\Q'),
        F.replace("id_key", F.lit("\\")),
        F.lit(r'\E)"\s*:'),
    )
    return quote_fractions("body", key_pattern)


def named_id(properties: Column) -> Column:
    """Look up the property named by ``id_key`` in a map of variants and return it as a string."""
    return member(properties[F.col("id_key")], "$", "string")


def explode_page_records(
    pages: DataFrame, feed: Feed, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each page's ``document`` into one row per ``record``, with a zero-based ``position``."""
    records = member("document", feed.records_path, "array<variant>")
    return pages.select(*keep_cols, F.posexplode(records).alias("position", "record"))


def with_field_texts(records: DataFrame, feed: Feed) -> DataFrame:
    """Unpack each ``record`` once into the ``texts`` struct that ``Field.text`` reads."""
    return with_computed(records, "texts", member("record", "$", feed.text_schema()))


def parse_contracts(
    pages: DataFrame, page_filter: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Convert the records in parsed contract pages to typed rows, each with its raw source JSON.

    A page that fails ``page_filter`` or has no records produces one row with a null ``position``.
    """
    return _extract_source_records(pages, CONTRACTS, page_filter, keep_cols).select(
        *keep_cols,
        "position",
        *[
            field.convert(field.text()).alias(field.column)
            for field in CONTRACTS.fields
        ],
        F.get("source", 0).alias("source_record_json"),
    )


def parse_components(
    pages: DataFrame, page_filter: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Convert the features in parsed flood pages to typed rows, as in ``parse_contracts``.

    Requires an ``id_key`` column. Coordinates missing from the properties fall back to the point geometry.
    """
    columns = {field.column: field.convert(field.text()) for field in FLOOD.fields}
    for axis, name in enumerate(("longitude", "latitude")):
        geometry_coord = to_double(
            member("record", f"$.geometry.coordinates[{axis}]", "string")
        )
        columns[name] = F.coalesce(columns[name], geometry_coord)
    return _extract_source_records(
        pages, FLOOD, page_filter, [*keep_cols, "id_key"], ["properties", "geometry"]
    ).select(
        *keep_cols,
        "position",
        to_long(
            named_id(member("record", "$.properties", "map<string,variant>"))
        ).alias("object_id"),
        *[value.alias(name) for name, value in columns.items()],
        F.get("source", 0).alias("source_record_json"),
        F.get("source", 1).alias("geometry_json"),
    )


def _extract_source_records(
    pages: DataFrame,
    feed: Feed,
    page_filter: Column,
    keep_cols: Sequence[str],
    members: Sequence[str] = (),
) -> DataFrame:
    """Extract each ``record`` with its ``texts`` and, as ``source``, the raw JSON of the record or its ``members``."""
    parsed_records = member("document", feed.records_path, "array<variant>").alias(
        "record"
    )
    split_pages = pages.withColumn(
        "source", split_json_list("body", feed.records_path, members)["elements"]
    )
    pairs = F.posexplode_outer(
        F.when(page_filter, F.arrays_zip(parsed_records, "source"))
    ).alias("position", "pair")
    return with_field_texts(
        split_pages.select(*keep_cols, pairs).select(*keep_cols, "position", "pair.*"),
        feed,
    )
