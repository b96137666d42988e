"""Typed trips and zones from raw CSV text lines.

The input is a table of lines (``path``, ``line_no``, ``line``), one row per
line of each source file. Fields are split by Spark's CSV parser
(``from_csv``, so double quotes may enclose a field and a quoted comma
belongs to the field) into text, then converted with the strict parsers
of :mod:`fareflow.functions.parsing`: a malformed cell becomes NULL and
never fails the job. The schema is fixed in advance and bound by
position; the header line of each file yields no row.

Everything runs as column expressions inside whole-stage code
generation; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.parsing import parse_as, strip_line_end
from fareflow.schema import TRIP_FIELDS, ZONE_FIELDS

TRIP_FILE_PREFIX = "trips/"
ZONE_FILE_PATH = "lookup/zone_lookup.csv"

# Text-only CSV options: no trimming (strings are kept as written), empty
# text as NULL, unlimited field length (junk lines can be long).
CSV_TEXT_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
}


def _text_schema(n: int) -> str:
    return ", ".join(f"f{i} STRING" for i in range(n))


def split_fields(line: str, fields: list[tuple[str, T.DataType]]) -> list:
    """Column expressions that split a CSV line and bind it by position to
    typed fields. Missing trailing fields are NULL; extra ones are ignored."""
    parsed = F.from_csv(strip_line_end(line), _text_schema(len(fields)), CSV_TEXT_OPTIONS)
    return [parse_as(parsed[f"f{i}"], dtype).alias(name) for i, (name, dtype) in enumerate(fields)]


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry data: not the first line of a file and not blank
    (a lone carriage return counts as blank)."""
    return lines.where((F.col("line_no") > 1) & (strip_line_end("line") != ""))


def parse_trip_lines(lines: DataFrame, path_prefix: str = TRIP_FILE_PREFIX) -> DataFrame:
    """Typed trip rows, with their ``path`` and ``line_no``, from the trip
    files of a lines table."""
    src = data_lines(lines.where(F.col("path").startswith(path_prefix)))
    return src.select("path", "line_no", *split_fields("line", TRIP_FIELDS))


def parse_zone_lines(lines: DataFrame, path: str = ZONE_FILE_PATH) -> DataFrame:
    """Typed zone rows from the lookup file of a lines table. ``NA``,
    ``NV`` and ``Unknown`` are ordinary values; repeated ids stay."""
    src = data_lines(lines.where(F.col("path") == path))
    return src.select(*split_fields("line", ZONE_FIELDS))
