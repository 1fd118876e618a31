"""Built-in templates: what an uploaded table of a known domain should look like.

A template is a Spark schema with, beside it, the limits and lists of values that a
schema cannot hold, and the rules its rows must keep. Rules that can mend a row carry
their repair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

from tablesmith.operators.repair import Repair
from tablesmith.operators.validate import Rule

Bounds = dict[str, tuple[float, float]]


@dataclass(frozen=True)
class Template:
    """``limits`` are inclusive, ``allowed`` lists the values of a column, and ``ids`` name one row each."""

    schema: StructType
    limits: Bounds
    allowed: dict[str, tuple[str, ...]]
    ids: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()

    @property
    def required(self) -> list[str]:
        """The columns that may hold no missing value."""
        return [f.name for f in self.schema if not f.nullable]


def within(limits: Bounds) -> tuple[Rule, ...]:
    """A range rule for each limited column."""
    return tuple(Rule("range", column, lo=low, hi=high) for column, (low, high) in limits.items())


def _columns(required: dict[str, str], optional: dict[str, str] | None = None) -> StructType:
    """A schema from column names and Spark's type names."""
    schema = StructType()
    for nullable, columns in ((False, required), (True, optional or {})):
        for name, kind in columns.items():
            schema = schema.add(name, kind, nullable)
    return schema


_MINING_LIMITS = {
    "tonnage": (0.0, 2000.0),
    "energy_used": (0.0, 5000.0),
    "ore_grade": (0.5, 5.0),
    "equipment_hours": (8.0, 24.0),
    "maintenance_cost": (500.0, 2000.0),
}
MINING = Template(
    schema=_columns({"mine_id": "string", "date": "date"} | dict.fromkeys(_MINING_LIMITS, "double")),
    limits=_MINING_LIMITS,
    allowed={"mine_id": ("MINE001", "MINE002", "MINE003", "MINE004")},
    rules=(
        *within(_MINING_LIMITS),
        Rule("non_negative", "tonnage"),
        Rule("non_negative", "energy_used"),
        Rule("increasing", "date"),
        Rule("ratio", "energy_used", name="proportional", other="tonnage", lo=2.5, hi=3.5),
        Rule("ratio", "energy_used", name="mining_domain", other="tonnage", lo=2.0, hi=4.0, empty_ok=True, repair=Repair("ratio", "energy_used", "tonnage", 2.5, 3.5)),
    ),
)

_HEALTHCARE_LIMITS = {"age": (0.0, 120.0), "blood_pressure_systolic": (80.0, 200.0), "blood_pressure_diastolic": (50.0, 120.0)}
HEALTHCARE = Template(
    schema=_columns(
        {"patient_id": "string", "age": "double", "gender": "string"},
        {"blood_pressure_systolic": "double", "blood_pressure_diastolic": "double", "diagnosis": "string"},
    ),
    limits=_HEALTHCARE_LIMITS,
    allowed={"gender": ("Male", "Female", "Other"), "diagnosis": ("Healthy", "Hypertension", "Diabetes", "Heart Disease", "Other")},
    ids=("patient_id",),
    rules=(
        Rule("unique", "patient_id"),
        *within(_HEALTHCARE_LIMITS),
        Rule("greater", "blood_pressure_systolic", name="healthcare_domain", other="blood_pressure_diastolic", repair=Repair("greater", "blood_pressure_systolic", "blood_pressure_diastolic", 10.0, 30.0)),
    ),
)

_ENERGY_LIMITS = {"power_output": (0.0, 1000.0), "max_capacity": (500.0, 1000.0), "efficiency": (70.0, 95.0)}
ENERGY = Template(
    schema=_columns({"station_id": "string", "timestamp": "timestamp_ntz"} | dict.fromkeys(_ENERGY_LIMITS, "double")),
    limits=_ENERGY_LIMITS,
    allowed={"station_id": ("STATION_A", "STATION_B", "STATION_C")},
    rules=(
        *within(_ENERGY_LIMITS),
        Rule("at_most", "power_output", name="energy_domain", other="max_capacity", repair=Repair("cap", "power_output", "max_capacity", 0.7, 0.95)),
    ),
)

TEMPLATES = {"mining": MINING, "healthcare": HEALTHCARE, "energy": ENERGY}
