"""Table metadata for a single version of a store."""

from __future__ import annotations

import hashlib
import json
import logging
from dataclasses import asdict, dataclass, field, fields, replace

log = logging.getLogger("chargemart.loads")


@dataclass(frozen=True)
class StoredTable:
    """Storage metadata for a table: its data folders, excluding the ``retired`` files superseded by upserts.

    Every write preserves the layout: partitioned by the ``partition_by`` columns, each defined by a SQL
    expression, and range-clustered by ``sort_by``. ``made_from`` holds the fingerprints of the sources that
    the table must stay in sync with, and ``modified`` distinguishes successive exports to the same path.
    """

    folders: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    sort_by: list[str] = field(default_factory=list)
    partition_by: dict[str, str] = field(default_factory=dict)
    made_from: dict[str, str] = field(default_factory=dict)
    modified: int = 0

    @property
    def stamp(self) -> str:
        """A fingerprint that changes whenever the table's data may have changed."""
        return digest([self.folders, self.retired, self.modified])


@dataclass
class Manifest:
    """A record of written and inherited tables, each stream's query id and last batch id, and catalog views."""

    tables: dict[str, StoredTable] = field(default_factory=dict)
    inherited: dict[str, StoredTable] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    query_ids: dict[str, str] = field(default_factory=dict)
    views: dict[str, dict] = field(default_factory=dict)

    @property
    def visible(self) -> dict[str, StoredTable]:
        return self.inherited | self.tables

    def updated(self, changes: Manifest) -> Manifest:
        return Manifest(
            *(
                getattr(self, attr.name) | getattr(changes, attr.name)
                for attr in fields(self)
            )
        )

    def over(self, base: dict[str, StoredTable]) -> Manifest:
        """Inherit the tables in ``base``, dropping any working copy superseded by a newer export."""
        current_tables = {}
        for name, table in self.tables.items():
            if (
                name in base
                and name in table.made_from
                and table.made_from[name] != base[name].stamp
            ):
                log.warning(
                    "%s has a new export, which takes the place of its working copy",
                    name,
                )
            else:
                current_tables[name] = table
        return replace(self, tables=current_tables, inherited=self.inherited | base)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        """Parse a manifest. Also supports the version 0.1 format, which lists only each table's folders."""
        payload = json.loads(text)
        for tables in (payload["tables"], payload["inherited"]):
            for name, table in tables.items():
                tables[name] = (
                    StoredTable(table)
                    if isinstance(table, list)
                    else StoredTable(**table)
                )
        return cls(**payload)


def digest(value: object) -> str:
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:16]
