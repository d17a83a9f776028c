"""CSV configurations that map the fields of a JSON observation to table columns."""

import csv
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.numbers import is_finite
from stationlake.functions.times import parse_wall_time
from stationlake.schemas import ddl


class FieldType(NamedTuple):
    json_type: str
    column_type: str
    read: Callable[[Column], Column]


FIELD_TYPES = {
    "text": FieldType("string", "string", lambda text: text),
    "wall_time": FieldType("string", "timestamp_ntz", parse_wall_time),
    "number": FieldType(
        "double", "double", lambda number: F.when(is_finite(number), number)
    ),
    "whole_number": FieldType(
        "double",
        "bigint",
        lambda number: F.when(number % 1 == 0, number.try_cast("bigint")),
    ),
}


class Field(NamedTuple):
    """Maps a JSON ``field``, top-level or nested under ``parent``, to its target column."""

    parent: str
    field: str
    column: str
    type: str


@dataclass(frozen=True)
class FieldMap:
    """Defines the JSON schema of an observation and the projection that flattens it."""

    fields: tuple[Field, ...]

    @classmethod
    def from_csv(cls, text: str) -> "FieldMap":
        """Parse CSV with the header ``parent,field,column,type``; ``#`` starts a comment line."""
        lines = [line for line in text.splitlines() if not line.startswith("#")]
        fields = tuple(Field(**row) for row in csv.DictReader(lines))
        if unknown_types := {field.type for field in fields} - FIELD_TYPES.keys():
            raise ValueError(f"unknown field types: {sorted(unknown_types)}")
        return cls(fields)

    @property
    def columns(self) -> dict[str, str]:
        """The names and SQL types of the flattened columns."""
        return {
            field.column: FIELD_TYPES[field.type].column_type for field in self.fields
        }

    @property
    def json_schema(self) -> str:
        by_parent: dict[str, dict[str, str]] = defaultdict(dict)
        for field in self.fields:
            by_parent[field.parent][field.field] = FIELD_TYPES[field.type].json_type
        top_level = by_parent.pop("", {})
        return ddl(
            top_level
            | {parent: f"struct<{ddl(nested)}>" for parent, nested in by_parent.items()}
        )

    def only(self, *columns: str) -> "FieldMap":
        """Return a map restricted to ``columns``, so that unused fields are not parsed."""
        return FieldMap(
            tuple(field for field in self.fields if field.column in columns)
        )

    def flatten(self, struct_name: str) -> list[Column]:
        """Return the column expressions that flatten a struct parsed with ``json_schema``."""
        columns = []
        for field in self.fields:
            path_parts = (struct_name, field.parent, field.field)
            path = ".".join(f"`{part}`" for part in path_parts if part)
            columns.append(
                FIELD_TYPES[field.type].read(F.col(path)).alias(field.column)
            )
        return columns


def _load_field_map(file_name: str) -> FieldMap:
    return FieldMap.from_csv(
        resources.files(__name__).joinpath(file_name).read_text("utf-8")
    )


HISTORY_FIELDS = _load_field_map("history.csv")
FIVE_MINUTE_FIELDS = _load_field_map("five_minute.csv")
ONE_DAY_FIELDS = _load_field_map("one_day.csv")
CURRENT_FIELDS = _load_field_map("current.csv")
FLAT_READING_FIELDS = _load_field_map("flat_reading.csv")
