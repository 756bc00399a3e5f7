"""Reader for CSV files that map retired place codes to their reviewed replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksledger.functions.text import empty_to_null, has_text, strip_byte_order_mark
from worksledger.operators.frames import with_computed
from worksledger.sources.tables import SCHEMAS

# A record ends at the first line break outside a quoted field. Empty lines don't match.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_override_files(files: DataFrame) -> DataFrame:
    """Parse override CSVs into one row per record with a non-blank ``old_psgc_code``.

    The four fields are read by position as untrimmed strings. ``file_accepted`` is false for every
    row of a file that contains a duplicate ``old_psgc_code``.
    """
    text = strip_byte_order_mark(F.col("file_bytes").cast("string"))
    lines = F.filter(
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0),
        lambda _, line_index: line_index > 0,
    )
    records = F.transform(
        lines, lambda line: F.from_csv(line, SCHEMAS["code_overrides"], {"escape": '"'})
    )
    parsed_df = with_computed(
        files,
        "records",
        F.filter(records, lambda record: has_text(record["old_psgc_code"])),
    )
    has_unique_codes = F.size(F.array_distinct("records.old_psgc_code")) == F.size(
        "records"
    )
    overrides = with_computed(parsed_df, "file_accepted", has_unique_codes).select(
        "file_path", "file_accepted", F.inline("records")
    )
    fields = [empty_to_null(name).alias(name) for name in overrides.columns[2:]]
    return overrides.select("file_path", *fields, "file_accepted")
