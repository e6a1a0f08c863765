"""Prevent name collisions between the caller's grouping keys and an operator's own columns.

Inside an operator the keys are aliased to reserved names, so a key can have any name. If a key
collides with one of the operator's input or output columns, such as the ``n`` of cells or the
``degree`` of a model, the key keeps its name and the other column gets an underscore suffix:
``n_``. Every operator also accepts the suffixed name, so operators can be chained as usual.
"""

import inspect
import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import wraps
from typing import Protocol

from pyspark.sql import DataFrame

_RESERVED_PREFIX = "_key_"


class KeyedModel(Protocol):
    """A dataclass that holds one model per group."""

    table: DataFrame
    by: Sequence[str]


class GroupKeys:
    """A mapping between the grouping keys ``by`` and their reserved aliases, ``hidden``."""

    def __init__(self, by: Sequence[str]):
        # Column names are case-insensitive in Spark. Keys aliased by an outer operator are skipped.
        self._aliases: dict[str, str] = {}
        for key in by:
            if not key.startswith(_RESERVED_PREFIX):
                alias = _RESERVED_PREFIX + re.sub("[^a-z0-9]", "_", key.lower())
                self._aliases[key.lower()] = _make_unique_name(
                    alias, [*by, *self._aliases.values()]
                )
        self.hidden = [self._aliases.get(key.lower(), key) for key in by]
        self._given = dict(zip(self.hidden, by))

    def __bool__(self) -> bool:
        """Return whether any key needs an alias."""
        return bool(self._aliases)

    def inside(self, name: str) -> str:
        """Map a caller's column name to the operator's internal name."""
        base_name = name.rstrip("_")
        return self._aliases.get(name.lower()) or (
            base_name if self.outside(base_name) == name else name
        )

    def outside(self, name: str) -> str:
        """Map an operator's internal column name to the caller's name."""
        return self._given.get(name) or _make_unique_name(name, list(self._aliases))

    def hide[Rows: DataFrame | KeyedModel](self, data: Rows) -> Rows:
        """Rename the columns of a DataFrame or model to the operator's internal names."""
        return _rename_columns(data, self.inside) if self else data

    def reveal[Rows: DataFrame | KeyedModel](self, data: Rows) -> Rows:
        """Rename the columns of a DataFrame or model back to the caller's names."""
        return _rename_columns(data, self.outside) if self else data


def grouped[**Arguments, Result](
    operator: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Alias the grouping keys in an operator's input DataFrames and restore them in its result.

    The keys come from the ``by`` argument or, for a method of a model, from the model's ``by``.
    """
    signature = inspect.signature(operator)

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        bound_args = signature.bind(*args, **kwargs).arguments
        keys = GroupKeys(
            bound_args["self"].by if "self" in bound_args else bound_args.get("by", ())
        )
        for name, value in bound_args.items():
            if name == "by":
                bound_args[name] = keys.hidden
            elif name == "self" or isinstance(value, DataFrame):
                bound_args[name] = keys.hide(value)
        return keys.reveal(operator(**bound_args))

    return wrapper


def _make_unique_name(name: str, existing_names: Sequence[str]) -> str:
    while name.lower() in existing_names:
        name += "_"
    return name


def _rename_columns[Rows: DataFrame | KeyedModel](
    data: Rows, rename: Callable[[str], str]
) -> Rows:
    if not isinstance(data, DataFrame):
        return replace(
            data,
            table=_rename_columns(data.table, rename),
            by=list(map(rename, data.by)),
        )
    names = list(map(rename, data.columns))
    return data if names == data.columns else data.toDF(*names)
