"""Strict line-by-line parsing of CSV exports.

Spark's built-in CSV reader is permissive: it trims numbers, accepts exponents and repairs stray
quotes. Here a line is a *record* only if it matches the declared schema exactly; other lines are
rejected without affecting adjacent ones. *Lines* are rows with ``file_name`` and ``raw_line``.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sparkcurves.sources.catalog import STRICT_READ_OPTIONS

MISSING_MARKER = "?"

# Possessive quantifiers prevent backtracking, so a line of any length is matched in a single pass.
_TEXT_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_NUMBER_PATTERNS = {"int": r"-?[0-9]{1,9}+", "double": r"-?[0-9]++(?:\.[0-9]++)?+"}


def _unquote(field: str) -> Column:
    unquoted = F.replace(
        F.expr(f"substr({field}, 2, length({field}) - 2)"), F.lit('""'), F.lit('"')
    )
    return F.when(F.startswith(F.expr(field), F.lit('"')), unquoted).otherwise(
        F.expr(field)
    )


@dataclass(frozen=True)
class CsvFormat:
    """A CSV schema that maps field names to 'int', 'double' or 'string', in file order.

    A field either contains no quotes or commas, or is fully quoted with embedded quotes doubled.
    After unquoting, empty fields and the ``missing`` marker are read as null. Nothing is trimmed.
    """

    fields: Mapping[str, str]
    missing: str = MISSING_MARKER

    def matches(self, complete: bool = False) -> Column:
        """Return whether ``raw_line`` is a valid record, with no null fields if ``complete``."""
        null_pattern = f"(?:{re.escape(self.missing)})?"
        null_pattern = rf'(?:{null_pattern}|"{null_pattern}")(?=,|\z)'
        patterns = []
        for dtype in self.fields.values():
            value_pattern = (
                _TEXT_PATTERN
                if dtype == "string"
                else f'(?:{_NUMBER_PATTERNS[dtype]}|"{_NUMBER_PATTERNS[dtype]}")'
            )
            patterns.append(
                f"(?!{null_pattern}){value_pattern}"
                if complete
                else f"(?>{null_pattern}|{value_pattern})"
            )
        header = re.escape(",".join(self.fields))
        return F.col("raw_line").rlike(rf"\A(?!{header}\z){','.join(patterns)}\z")

    def class_of_non_data(self) -> Column:
        """Return 'blank' or 'header' for non-data lines, and null otherwise."""
        is_blank = F.expr("raw_line IS NULL OR trim(raw_line) = ''")
        return F.when(is_blank, "blank").when(
            F.col("raw_line") == ",".join(self.fields), "header"
        )

    def classify(self, lines: DataFrame) -> DataFrame:
        """Add ``line_class``: 'blank', 'header', 'malformed', 'incomplete' or 'complete'."""
        return lines.withColumn(
            "line_class",
            self.class_of_non_data()
            .when(self.matches(complete=True), "complete")
            .when(self.matches(), "incomplete")
            .otherwise("malformed"),
        )

    def _split(self) -> Column:
        """Split a record into fields.

        Only strings can contain commas, so a plain split suffices unless a string field appears
        before the last position.
        """
        if "string" not in list(self.fields.values())[:-1]:
            return F.split("raw_line", ",", len(self.fields))
        return F.regexp_extract_all(
            F.concat("raw_line", F.lit(",")), F.lit(f"({_TEXT_PATTERN}),")
        )

    def records(
        self, lines: DataFrame, keep_cols: Sequence[str] = (), complete: bool = False
    ) -> DataFrame:
        """Parse records into ``keep_cols`` plus typed fields, dropping nulls if ``complete``."""
        string_cols = [
            _unquote(f"fields[{i}]").alias(name) for i, name in enumerate(self.fields)
        ]
        typed_cols = [
            F.nullif(F.nullif(name, F.lit("")), F.lit(self.missing))
            .cast(dtype)
            .alias(name)
            for name, dtype in self.fields.items()
        ]
        return (
            lines.filter(self.matches(complete))
            .select(*keep_cols, self._split().alias("fields"))
            .select(*keep_cols, *string_cols)
            .select(*keep_cols, *typed_cols)
        )


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    input_dir: str,
    line_sep: str | None = None,
) -> DataFrame:
    """Read the lines of all exports under a directory, via ``spark.read`` or ``spark.readStream``.

    An export is a single file or a ``file_name=<name>`` directory of part files, which is how Spark
    writes an export too large for one task. Any standard line ending is accepted unless
    ``line_sep`` is set.
    """

    def decode_path(encoded: Column | str) -> Column:
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    path = decode_path("_metadata.file_path")
    partition_value = decode_path(
        F.regexp_extract(path, "/file_name=([^/]+)/[^/]+$", 1)
    )
    file_name = F.substring_index(
        F.coalesce(F.nullif(partition_value, F.lit("")), path), "/", -1
    )
    raw_df = reader.text(input_dir, lineSep=line_sep, recursiveFileLookup=True)
    return raw_df.select(file_name.alias("file_name"), F.col("value").alias("raw_line"))


def read_complete_rows(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files with headers using any schema, dropping malformed rows and rows with nulls.

    Uses Spark's built-in reader, which also accepts timestamps, exponents and NaN.
    """
    options = {
        "header": True,
        "nullValue": MISSING_MARKER,
        "escape": '"',
        "mode": "DROPMALFORMED",
    }
    return (
        spark.read.options(**STRICT_READ_OPTIONS).csv(path, schema, **options).dropna()
    )
