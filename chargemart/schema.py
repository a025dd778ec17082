"""The insurance data model: source file format, validation rules and table schemas for each layer."""

from chargemart.operators.validation import category_field, number_field
from chargemart.sources.delimited import Layout
from chargemart.sources.spec import Between, ColumnSpec, OneOf, TableSpec

# Allowed values for each attribute.
AGE_RANGE = Between(0, 120)
CHILDREN_RANGE = Between(0, 20)
BMI_RANGE = Between(10, 80)
CHARGE_RANGE = Between(0)
SEXES = OneOf(("male", "female"))
SMOKER_STATUSES = OneOf(("yes", "no"))
REGIONS = OneOf(("northeast", "northwest", "southeast", "southwest"))
POLICY_STATUSES = OneOf(("active", "expired", "cancelled"))

# Source files have no currency field; their charges are in this currency.
CURRENCY = "USD"

# Source fields in file order. A row's reject reason is the first validation rule that it fails.
FIELDS = (
    number_field("age", AGE_RANGE),
    category_field("sex", SEXES),
    number_field("bmi", BMI_RANGE, decimal=(5, 2)),
    number_field("children", CHILDREN_RANGE),
    category_field("smoker", SMOKER_STATUSES),
    category_field("region", REGIONS),
    number_field("charges", CHARGE_RANGE, decimal=(12, 2), breach="negative"),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)
CSV_LAYOUT = Layout(FIELD_NAMES)


def _key_column(name: str, parent: TableSpec | None = None) -> ColumnSpec:
    return ColumnSpec(name, "bigint", unique=True, parent=parent)


def _audit_timestamp_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, "timestamp", stamped=True)


INSURANCE_LINES = TableSpec.unconstrained(
    "landing",
    "insurance_lines",
    file_name="string",
    line_no="bigint",
    line_text="string",
    landed_at="timestamp",
)

INSURANCE_RAW = TableSpec(
    "staging",
    "insurance_raw",
    (
        _key_column("row_id"),
        *(ColumnSpec(name, "string", nullable=True) for name in FIELD_NAMES),
    ),
)

INSURANCE_REJECTS = TableSpec(
    "audit",
    "insurance_rejects",
    (
        _key_column("reject_id"),
        ColumnSpec("row_id", "bigint"),
        ColumnSpec("reject_reason", "string", width=4000),
        _audit_timestamp_column("rejected_at"),
    ),
)

PERSON = TableSpec(
    "core",
    "person",
    (
        _key_column("person_id"),
        ColumnSpec("age", "tinyint", check=AGE_RANGE),
        ColumnSpec("sex", "string", width=10, check=SEXES),
        ColumnSpec("region", "string", width=20, check=REGIONS),
        ColumnSpec("children", "tinyint", check=CHILDREN_RANGE),
        ColumnSpec("stg_row_id", "bigint", nullable=True, unique=True),
        _audit_timestamp_column("created_at"),
    ),
)

HEALTH_PROFILE = TableSpec(
    "core",
    "health_profile",
    (
        _key_column("person_id", parent=PERSON),
        ColumnSpec("bmi", "decimal(5,2)", check=BMI_RANGE),
        ColumnSpec("smoker", "string", width=3, check=SMOKER_STATUSES),
        _audit_timestamp_column("updated_at"),
    ),
)

INSURANCE_POLICY = TableSpec(
    "core",
    "insurance_policy",
    (
        _key_column("policy_id"),
        ColumnSpec("person_id", "bigint", parent=PERSON),
        ColumnSpec("policy_number", "string", width=30, unique=True),
        ColumnSpec("policy_start_dt", "date"),
        ColumnSpec("policy_status", "string", width=10, check=POLICY_STATUSES),
        _audit_timestamp_column("created_at"),
    ),
)

POLICY_CHARGE = TableSpec(
    "core",
    "policy_charge",
    (
        _key_column("policy_id", parent=INSURANCE_POLICY),
        ColumnSpec("annual_charge", "decimal(12,2)", check=CHARGE_RANGE),
        ColumnSpec("currency_code", "string", width=3, default=CURRENCY),
    ),
)

DIM_DATE = TableSpec(
    "mart",
    "dim_date",
    (
        _key_column("date_key"),
        ColumnSpec("date", "date", unique=True),
        ColumnSpec("year", "smallint"),
        ColumnSpec("quarter", "tinyint"),
        ColumnSpec("month", "tinyint"),
        ColumnSpec("month_name", "string", width=10),
        ColumnSpec("day", "tinyint"),
        ColumnSpec("day_of_week", "tinyint"),
        ColumnSpec("day_name", "string", width=10),
        ColumnSpec("is_weekend", "boolean"),
    ),
)


def _category_dimension(name: str, width: int) -> TableSpec:
    columns = _key_column(f"{name}_key"), ColumnSpec(
        name, "string", width=width, unique=True
    )
    return TableSpec("mart", f"dim_{name}", columns)


DIM_SEX = _category_dimension("sex", width=10)
DIM_SMOKER = _category_dimension("smoker", width=3)
DIM_REGION = _category_dimension("region", width=20)

DIM_PERSON = TableSpec(
    "mart",
    "dim_person",
    (
        _key_column("person_key"),
        ColumnSpec("person_id", "bigint", unique=True),
        ColumnSpec("age", "tinyint"),
        ColumnSpec("children", "tinyint"),
        ColumnSpec("sex_key", "bigint", parent=DIM_SEX),
        ColumnSpec("smoker_key", "bigint", parent=DIM_SMOKER),
        ColumnSpec("region_key", "bigint", parent=DIM_REGION),
        _audit_timestamp_column("created_utc"),
    ),
)

FACT_CHARGE = TableSpec(
    "mart",
    "fact_insurance_charge",
    (
        _key_column("fact_id"),
        ColumnSpec("policy_id", "bigint", unique=True),
        ColumnSpec("person_key", "bigint", parent=DIM_PERSON),
        ColumnSpec("policy_start_date_key", "bigint", parent=DIM_DATE),
        ColumnSpec("annual_charge", "decimal(12,2)"),
        ColumnSpec("currency_code", "string", width=3),
        _audit_timestamp_column("load_utc"),
    ),
)

# Facts can be partitioned by start month (yyyyMM as an integer) and then read with that partition column.
START_MONTH_PARTITIONING = {"start_month": "policy_start_date_key div 100"}
MONTHLY_FACTS = FACT_CHARGE.extended(start_month="bigint")

# Listed in dependency order: parent tables come before the tables that reference them.
CORE_TABLES = (PERSON, HEALTH_PROFILE, INSURANCE_POLICY, POLICY_CHARGE)
WAREHOUSE_TABLES = (DIM_DATE, DIM_SEX, DIM_SMOKER, DIM_REGION, DIM_PERSON, FACT_CHARGE)

CATEGORY_DIMENSIONS = {"region": DIM_REGION, "sex": DIM_SEX, "smoker": DIM_SMOKER}
