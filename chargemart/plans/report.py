"""Load reporting: control counts and row previews."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from chargemart.sources.spec import TableSpec

log = logging.getLogger("chargemart.loads")

# Maps each table to the metric name used to report its row count.
CONTROL_COUNTS = {
    "insurance_raw": "rows_loaded",
    "insurance_rejects": "rejected_rows",
    "person": "oltp_persons",
    "insurance_policy": "oltp_policies",
    "policy_charge": "oltp_charges",
    "dim_person": "dim_person_rows",
    "fact_insurance_charge": "fact_rows",
}
PREVIEW_ROWS = 10


@dataclass(frozen=True)
class LoadReport:
    """Control counts and labelled row previews for a load."""

    counts: dict[str, int]
    previews: dict[str, list[Row]] = field(default_factory=dict)

    @classmethod
    def of(
        cls, row_counts: Mapping[TableSpec, int], **previews: DataFrame
    ) -> LoadReport:
        counts = {
            CONTROL_COUNTS[t.name]: n
            for t, n in row_counts.items()
            if t.name in CONTROL_COUNTS
        }
        return cls(
            counts, {label: df.take(PREVIEW_ROWS) for label, df in previews.items()}
        )

    def __or__(self, other: LoadReport) -> LoadReport:
        return LoadReport(self.counts | other.counts, self.previews | other.previews)

    def logged(self, step: str) -> LoadReport:
        """Log the counts and return ``self``. Previews may contain health data, so they log only at debug level."""
        log.info(
            "%s: %s", step, ", ".join(f"{name}={n}" for name, n in self.counts.items())
        )
        for label, rows in self.previews.items():
            for row in rows:
                log.debug("%s: %s", label, row.asDict())
        return self
