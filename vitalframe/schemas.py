"""Declared raw schemas and table specifications.

Each raw table has a primary key, a cursor column (the column whose growth
marks new or changed rows at the source) and, for children, a foreign key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(6,2)": T.DecimalType(6, 2),
}


def struct_of(spec: str) -> T.StructType:
    """Build a schema from ``"name type, name type, ..."``; every field is nullable."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    name: str
    primary_key: str
    cursor: str
    schema: T.StructType
    parent: tuple[str, str, str] | None = None  # (column, parent table, parent column)
    not_null: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def non_key_columns(self) -> list[str]:
        return [c for c in self.columns if c != self.primary_key]


CUSTOMERS = TableSpec(
    "customers", "customer_id", "updated_at",
    struct_of("customer_id bigint, first_name string, last_name string, email string, "
            "date_of_birth date, gender string, created_at timestamp_ntz, "
            "updated_at timestamp_ntz"),
    not_null=("customer_id", "first_name", "last_name", "email", "date_of_birth", "gender"),
)

MEDICAL_CHECKUPS = TableSpec(
    "medical_checkups", "checkup_id", "checkup_date",
    struct_of("checkup_id bigint, customer_id bigint, checkup_date timestamp_ntz, "
            "checkup_type string, height_cm decimal(6,2), weight_kg decimal(6,2), "
            "notes string, created_at timestamp_ntz"),
    parent=("customer_id", "customers", "customer_id"),
    not_null=("checkup_id", "customer_id", "checkup_date", "height_cm", "weight_kg"),
)

BLOOD_PRESSURE_READINGS = TableSpec(
    "blood_pressure_readings", "reading_id", "created_at",
    struct_of("reading_id bigint, checkup_id bigint, systolic_pressure int, "
            "diastolic_pressure int, heart_rate int, measurement_time timestamp_ntz, "
            "notes string, created_at timestamp_ntz"),
    parent=("checkup_id", "medical_checkups", "checkup_id"),
    not_null=("reading_id", "checkup_id", "systolic_pressure", "diastolic_pressure",
              "heart_rate", "measurement_time"),
)

BLOOD_SUGAR_READINGS = TableSpec(
    "blood_sugar_readings", "reading_id", "created_at",
    struct_of("reading_id bigint, checkup_id bigint, glucose_level decimal(6,2), "
            "measurement_type string, measurement_time timestamp_ntz, notes string, "
            "created_at timestamp_ntz"),
    parent=("checkup_id", "medical_checkups", "checkup_id"),
    not_null=("reading_id", "checkup_id", "glucose_level", "measurement_type",
              "measurement_time"),
)

CHOLESTEROL_READINGS = TableSpec(
    "cholesterol_readings", "reading_id", "created_at",
    struct_of("reading_id bigint, checkup_id bigint, total_cholesterol decimal(6,2), "
            "ldl_cholesterol decimal(6,2), hdl_cholesterol decimal(6,2), "
            "triglycerides decimal(6,2), fasting_hours int, measurement_time timestamp_ntz, "
            "notes string, created_at timestamp_ntz"),
    parent=("checkup_id", "medical_checkups", "checkup_id"),
    not_null=("reading_id", "checkup_id", "total_cholesterol", "ldl_cholesterol",
              "hdl_cholesterol", "triglycerides", "measurement_time"),
)

SODIUM_READINGS = TableSpec(
    "sodium_readings", "reading_id", "created_at",
    struct_of("reading_id bigint, checkup_id bigint, sodium_level decimal(6,2), "
            "test_type string, measurement_time timestamp_ntz, notes string, "
            "created_at timestamp_ntz"),
    parent=("checkup_id", "medical_checkups", "checkup_id"),
    not_null=("reading_id", "checkup_id", "sodium_level", "measurement_time"),
)

# The six source tables, in load order (parents before children).
SOURCE_TABLES: dict[str, TableSpec] = {
    t.name: t for t in (CUSTOMERS, MEDICAL_CHECKUPS, BLOOD_PRESSURE_READINGS,
                        BLOOD_SUGAR_READINGS, CHOLESTEROL_READINGS, SODIUM_READINGS)
}

READING_TABLES = ("blood_pressure_readings", "blood_sugar_readings",
                  "cholesterol_readings", "sodium_readings")

# Change batches from a later extraction share the schema of their target.
BATCH_TABLES = {"customers_batch": CUSTOMERS, "medical_checkups_batch": MEDICAL_CHECKUPS}


def spec_for(name: str) -> TableSpec:
    if name in SOURCE_TABLES:
        return SOURCE_TABLES[name]
    if name in BATCH_TABLES:
        b = BATCH_TABLES[name]
        return TableSpec(name, b.primary_key, b.cursor, b.schema, b.parent, b.not_null)
    raise KeyError(f"unknown table {name!r}")
