"""Declared schemas of the raw, silver, feed and fact tables.

Raw tables keep the column names, order and types of the national road-injury
files.  Every field is nullable, because the raw files promise nothing.  Column
order matters for delimited text, which binds columns by position.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def schema_of(ddl: str) -> StructType:
    """Nullable schema from ``"name type, name type, ..."``."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema, the key renames applied on load and its partition columns."""

    name: str
    schema: StructType
    renames: dict[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


ACCIDENTS = TableSpec(
    "accidents",
    schema_of(
        "Accident_Id bigint, jour int, mois int, an int, hrmn string, lum int, dep string, "
        "com string, agg int, int int, atm int, col int, adr string, lat string, long string"
    ),
    renames={"Accident_Id": "Num_Acc"},
)

ROADS = TableSpec(
    "roads",
    schema_of(
        "Num_Acc bigint, catr int, voie string, v1 int, v2 string, circ int, nbv int, vosp int, "
        "prof int, pr string, pr1 string, plan int, lartpc int, larrout int, surf int, infra int, "
        "situ int, vma int"
    ),
)

VEHICLES = TableSpec(
    "vehicles",
    schema_of(
        "Num_Acc bigint, id_vehicule string, num_veh string, senc int, catv int, obs int, "
        "obsm int, choc int, manv int, motor int, occutc int"
    ),
)

PERSONS = TableSpec(
    "persons",
    schema_of(
        "Num_Acc bigint, id_usager string, id_vehicule string, num_veh string, place int, "
        "catu int, grav int, sexe int, an_nais int, trajet int, secu1 int, secu2 int, secu3 int, "
        "locp int, actp int, etatp int"
    ),
)

PERSON_FEED = TableSpec(
    "person_feed",
    schema_of(
        "Num_Acc bigint, dep string, atm int, date_accident date, heure int, grav int, "
        "file_name string, arrived_at timestamp"
    ),
)

RAW_TABLES: dict[str, TableSpec] = {s.name: s for s in (ACCIDENTS, ROADS, VEHICLES, PERSONS)}

# Cleaned accidents: the raw columns with the key renamed, coordinates parsed,
# and the derived hour and date appended.
CLEAN_ACCIDENTS_SCHEMA = schema_of(
    "Num_Acc bigint, jour int, mois int, an int, hrmn string, lum int, dep string, com string, "
    "agg int, int int, atm int, col int, adr string, lat double, long double, heure int, "
    "date_accident date"
)

# One row per person involved, with the attributes of the person's accident.
PERSON_FACTS_SCHEMA = schema_of(
    "Num_Acc bigint, dep string, atm int, date_accident date, heure int, grav int"
)

SILVER_TABLES: dict[str, TableSpec] = {
    "accidents": TableSpec("accidents", CLEAN_ACCIDENTS_SCHEMA, partition_by=("dep",)),
    "persons": PERSONS,
    "roads": ROADS,
    "vehicles": VEHICLES,
}
