"""Helpers for building columns from names and Python values."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a single typed literal from nested lists and dicts of any size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
