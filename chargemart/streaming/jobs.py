"""Registry of streaming jobs and their source tables, keyed by job name."""

from chargemart.schema import (
    FACT_CHARGE,
    INSURANCE_LINES,
    INSURANCE_POLICY,
    PERSON,
    POLICY_CHARGE,
)
from chargemart.streaming import deliveries, policies, warehouse

_SOURCES = {
    deliveries.route_lines: (INSURANCE_LINES,),
    deliveries.track_reject_rates: (INSURANCE_LINES,),
    policies.track_policy_intake: (INSURANCE_POLICY,),
    policies.track_number_clashes: (INSURANCE_POLICY,),
    warehouse.upsert_people: (PERSON,),
    warehouse.pair_policies_and_charges: (INSURANCE_POLICY, POLICY_CHARGE),
    warehouse.track_regional_kpis: (FACT_CHARGE,),
}

STREAMS = {job.__name__: (job, sources) for job, sources in _SOURCES.items()}
