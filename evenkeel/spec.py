"""Table metadata beyond column types: keys, length limits, enums and defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from evenkeel.functions.generated import is_generated


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``columns`` to ``parent_columns`` of the ``parent`` table."""

    name: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """A table's constraints and metadata. Data files do not store these, so declare them here.

    Attributes:
        key: The primary key columns, in order.
        not_null: Non-key columns that must not be null.
        max_length: The maximum length of each string column, in code points.
        enums: The allowed labels of each string column.
        enum_names: The enum name of each string column; several columns may share an enum. If an
            enum has no declared labels, they are inferred from the values in its columns.
        defaults: Each column's default as an SQL expression, such as ``'EUR'`` or ``now()``.
        json_columns: String columns that are compared by their parsed JSON value.
        foreign_keys: Validated on request and reported in catalogs, but never enforced on load.
        indexes: Index names, for catalog comparison only.
    """

    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    enums: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    json_columns: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    indexes: tuple[str, ...] = ()
    enum_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        """All non-nullable columns, with the primary key columns first."""
        return tuple(dict.fromkeys(self.key + self.not_null))

    def content_columns(self, columns: Iterable[str]) -> list[str]:
        """Return the ``columns`` that are not generated by the database."""
        return [
            name for name in columns if not is_generated(name, self.defaults.get(name))
        ]

    def enum_columns(self, table: str) -> dict[str, str]:
        """Map each enum column to its enum name, which defaults to ``table.column``."""
        return {
            **{column: f"{table}.{column}" for column in self.enums},
            **self.enum_names,
        }

    def restricted_to(self, columns: Iterable[str]) -> TableSpec:
        """Return the spec for a projection onto ``columns``, dropping foreign keys and indexes."""
        selected_cols = set(columns)

        def filter_entries(mapping: Mapping[str, Any]) -> dict[str, Any]:
            return {
                name: value for name, value in mapping.items() if name in selected_cols
            }

        key = self.key if selected_cols.issuperset(self.key) else ()
        return TableSpec(
            key=key,
            not_null=tuple(
                name
                for name in self.required
                if name in selected_cols and name not in key
            ),
            max_length=filter_entries(self.max_length),
            enums=filter_entries(self.enums),
            enum_names=filter_entries(self.enum_names),
            defaults=filter_entries(self.defaults),
            json_columns=tuple(
                name for name in self.json_columns if name in selected_cols
            ),
        )

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> TableSpec:
        """Build a spec from parsed JSON whose keys match the attribute names."""
        values = _lists_to_tuples(data)
        foreign_keys = tuple(
            ForeignKey(**entry) for entry in values.pop("foreign_keys", ())
        )
        return cls(**values, foreign_keys=foreign_keys)


EMPTY_SPEC = TableSpec()


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return tuple(_lists_to_tuples(element) for element in value)
    return value
