"""Declarative job specifications.

A spec says *what* a job loads and checks; the operators decide *how*.  They
are frozen dataclasses so they can be shared between driver and tasks and
built from plain dicts (``Spec(**mapping)``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

SEVERITY_ERROR = "error"
SEVERITY_WARNING = "warning"


@dataclass(frozen=True)
class ColumnRule:
    """One target column of a dataset: transforms applied in order, optional rename.

    A transform is a name, or a name with arguments such as
    ``("cast", "date", "dd.MM.yyyy")``.  A rule with a ``constant`` adds a
    column that the source doesn't have.  An ``optional`` column may be missing
    from some files, whose rows then read NULL there.
    """

    name: str
    transforms: tuple[str | tuple[str, ...], ...] = ()
    standard_name: str | None = None
    constant: str | None = None
    optional: bool = False

    @property
    def output_name(self) -> str:
        return self.standard_name or self.name


@dataclass(frozen=True)
class RowRule:
    """A row-level data-quality rule on one batch.

    ``check`` is one of ``row_count``, ``not_null``, ``not_negative``,
    ``allowed_values`` or ``regex``.
    """

    check: str
    column: str | None = None
    severity: str = SEVERITY_WARNING
    values: tuple[str, ...] = ()
    pattern: str | None = None

    @property
    def name(self) -> str:
        return self.check if self.column is None else f"{self.check}.{self.column}"


@dataclass(frozen=True)
class TableRule:
    """A table-level rule run on a whole Gold table after a load.

    ``check`` is one of ``row_count_min``, ``not_null``, ``not_negative``,
    ``zero_check``, ``allowed_values``, ``duplicate_key`` or
    ``referential_integrity``.
    """

    check: str
    column: str | None = None
    severity: str = SEVERITY_WARNING
    values: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()
    minimum: int = 1
    ref_table: str | None = None
    ref_column: str | None = None
    unknown_key: int = -1

    @property
    def name(self) -> str:
        if self.check == "duplicate_key":
            return f"duplicate_key.{'_'.join(self.columns)}"
        return self.check if self.column is None else f"{self.check}.{self.column}"


@dataclass(frozen=True)
class ColumnMask:
    """Bind a mask function to a column; exempt roles read clear values."""

    column: str
    mask: str
    exempt_roles: tuple[str, ...] = ()


@dataclass(frozen=True)
class DatasetSpec:
    """Landing -> Bronze -> Silver standardization of one source dataset."""

    name: str
    file_format: str
    source_schema: StructType
    columns: tuple[ColumnRule, ...]
    bronze_table: str
    silver_table: str
    rules: tuple[RowRule, ...] = ()
    masks: tuple[ColumnMask, ...] = ()
    reader_options: dict = field(default_factory=dict)
    file_glob: str | None = None
    error_table: str | None = None

    @property
    def bad_record_table(self) -> str:
        return self.error_table or f"{self.silver_table}_error"

    @property
    def output_columns(self) -> list[str]:
        return [c.output_name for c in self.columns]


@dataclass(frozen=True)
class Scd2Spec:
    """A type-2 dimension keyed by one natural key."""

    name: str
    target_table: str
    natural_key: str
    surrogate_key: str
    tracked_columns: tuple[str, ...]
    effective_from_column: str
    # Extra columns that break ties between rows of one key, batch and start
    # date, compared after the effective column and before the hash.
    tie_break_columns: tuple[str, ...] = ()
    unknown_key: int = -1
    rules: tuple[TableRule, ...] = ()
    masks: tuple[ColumnMask, ...] = ()


@dataclass(frozen=True)
class DimensionLookup:
    """How a fact finds its key in one dimension."""

    name: str
    natural_key_source: str
    natural_key_dimension: str
    surrogate_key: str
    effective_from: str = "effective_from"
    effective_to: str = "effective_to"
    unknown_key: int = -1


@dataclass(frozen=True)
class FactSpec:
    """An idempotent fact load with point-in-time key lookups."""

    target_table: str
    bridge_table: str
    transaction_id_column: str
    transaction_date_column: str
    hash_columns: tuple[str, ...]
    measures: tuple[str, ...]
    degenerate_columns: tuple[str, ...]
    dimensions: tuple[DimensionLookup, ...]
    # Order of preference among rows of one batch that share a hash.
    dedupe_order: tuple[str, ...] = ()
    rules: tuple[TableRule, ...] = ()
