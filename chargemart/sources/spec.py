"""Table schema definitions: types, defaults and the constraints that Parquet cannot enforce."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargemart.functions.dates import truncated_timestamp_lit


@dataclass(frozen=True)
class Between:
    """An inclusive range constraint. Without ``high``, only the lower bound is checked."""

    low: int
    high: int | None = None

    def holds(self, value: Column) -> Column:
        return (
            value >= self.low
            if self.high is None
            else value.between(self.low, self.high)
        )


@dataclass(frozen=True)
class OneOf:
    """A constraint that requires an exact match with one of the allowed strings."""

    values: tuple[str, ...]

    def holds(self, value: Column) -> Column:
        return value.isin(*self.values)


@dataclass(frozen=True)
class ColumnSpec:
    """A column's name, type, constraints and default.

    ``parent`` makes it a foreign key to that table's first column. If a write omits the
    column, it is filled with ``default``, or with the run timestamp when ``stamped`` is set.
    """

    name: str
    dtype: str
    nullable: bool = False
    width: int | None = None
    check: Between | OneOf | None = None
    unique: bool = False
    parent: TableSpec | None = None
    default: str | None = None
    stamped: bool = False

    def default_value(self, run_time: datetime) -> Column:
        if self.stamped:
            return truncated_timestamp_lit(run_time)
        if self.default is None and not self.nullable:
            raise ValueError(f"{self.name} is required and has no default")
        return F.lit(self.default)


@dataclass(frozen=True)
class TableSpec:
    """A named table in one layer of the warehouse."""

    layer: str
    name: str
    columns: tuple[ColumnSpec, ...]

    @classmethod
    def unconstrained(cls, layer: str, name: str, /, **dtypes: str) -> TableSpec:
        """Create a table spec from column names and types, with no constraints."""
        return cls(layer, name, ()).extended(**dtypes)

    @property
    def key(self) -> str:
        """The name of the first column, which foreign keys reference."""
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{column.name}` {column.dtype}" for column in self.columns)

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    def extended(self, **dtypes: str) -> TableSpec:
        """Return a copy with extra nullable columns, which are not visible to readers using the original spec."""
        extra_columns = tuple(
            ColumnSpec(name, dtype, nullable=True) for name, dtype in dtypes.items()
        )
        return replace(self, columns=self.columns + extra_columns)

    def conform(self, df: DataFrame, run_time: datetime) -> DataFrame:
        """Project and cast ``df`` to the declared schema, filling missing columns with their defaults."""
        input_dtypes = dict(df.dtypes)

        def conform_column(column: ColumnSpec) -> Column | str:
            if input_dtypes.get(column.name) == column.dtype:
                return column.name
            value = (
                F.col(column.name)
                if column.name in input_dtypes
                else column.default_value(run_time)
            )
            return value.cast(column.dtype).alias(column.name)

        return df.select([conform_column(column) for column in self.columns])
