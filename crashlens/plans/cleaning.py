"""Cleaning of the four raw road-injury tables (raw to silver), with quarantine and audit.

Rules, in the order they apply:

* accidents: derive the hour from ``hrmn``; drop rows whose hour is known and
  outside 0-23; drop rows without a key; keep one row per key (the first by the
  other columns, NULL last); parse the decimal-comma coordinates; build the date.
* persons: drop rows without a key or with an outcome code other than 1-4;
  remove exact duplicate rows.
* roads: drop rows without a key; keep one row per key as for accidents.
* vehicles: drop rows without a key; remove exact duplicate rows.

Malformed text never fails a run: it becomes NULL.  ``strict=True`` instead
rejects the whole input when any hour, date or coordinate is malformed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parsing import (
    calendar_date,
    calendar_date_is_malformed,
    decimal_comma,
    decimal_comma_is_malformed,
    leading_integer,
    leading_integer_is_malformed,
)
from crashlens.operators.cleaning import (
    apart,
    beyond_distinct,
    beyond_first,
    cleaning_audit,
    first_per_key,
    in_range_or_null,
    one_of,
    require,
)
from crashlens.sources.schemas import ACCIDENTS, PERSONS, ROADS

KEY = "Num_Acc"
RAW_ACCIDENT_KEY = "Accident_Id"
VALID_HOURS = (0, 23)
# Outcome codes of a person: 1 unharmed, 2 killed, 3 hospitalised, 4 slightly hurt.
VALID_OUTCOMES = (1, 2, 3, 4)

# Columns that decide which raw row of a repeated key is kept (schema order).
ACCIDENT_ORDER = [c for c in ACCIDENTS.columns if c != RAW_ACCIDENT_KEY]
ROAD_ORDER = [c for c in ROADS.columns if c != KEY]


# Raw columns behind the derived ones.
DERIVED_FROM = {"heure": ["hrmn"], "date_accident": ["an", "mois", "jour"]}


class MalformedInputError(ValueError):
    """Raised by strict cleaning when a raw value cannot be parsed."""


def _with_accident_key(raw: DataFrame) -> DataFrame:
    return raw.withColumnRenamed(RAW_ACCIDENT_KEY, KEY) if RAW_ACCIDENT_KEY in raw.columns else raw


def _with_raw_accident_key(raw: DataFrame) -> DataFrame:
    return raw.withColumnRenamed(KEY, RAW_ACCIDENT_KEY) if RAW_ACCIDENT_KEY not in raw.columns else raw


def accident_is_malformed() -> Column:
    """True for a raw accident row with an unreadable hour, date or coordinate."""
    return (
        leading_integer_is_malformed("hrmn")
        | calendar_date_is_malformed("an", "mois", "jour")
        | decimal_comma_is_malformed("lat")
        | decimal_comma_is_malformed("long")
    )


def check_accidents_well_formed(raw: DataFrame) -> None:
    """Fail fast, before anything is written, if any raw accident row is malformed."""
    df = _with_accident_key(raw)
    bad = df.where(accident_is_malformed()).select(KEY, "hrmn", "an", "mois", "jour", "lat", "long").limit(1).collect()
    if bad:
        raise MalformedInputError(f"malformed accident row: {bad[0].asDict()}")


def _copy_of(df: DataFrame) -> Column:
    """The same for rows that are equal in all columns, and hardly ever for others."""
    return F.xxhash64(*df.columns)


def _merged(df: DataFrame, by: Column, merge: Callable[[DataFrame], DataFrame], few_repeats: bool) -> DataFrame:
    """``merge`` of the rows that share their value of ``by``; it leaves others as they are."""
    if not few_repeats:
        return merge(df)
    single, others = apart(df, by)
    return single.unionByName(merge(others))


def clean_accidents(raw: DataFrame, strict: bool = False, columns: Sequence[str] | None = None, few_repeats: bool = False) -> DataFrame:
    """Cleaned accidents: one row per ``Num_Acc`` with ``heure`` and ``date_accident`` derived.

    With ``columns``, only the key and these are returned, and raw columns that come after
    the last one needed are not read: which row of a repeated key is first can differ
    without them, but not what it holds in the columns before them.

    With ``strict=True`` the plan carries a guard that makes any job reading it fail on
    the first malformed raw value; call :func:`check_accidents_well_formed` first to fail
    before a write starts.

    ``few_repeats`` first searches for repeated keys, at once, so that only their rows are shuffled.
    """
    df = _with_accident_key(raw)
    if strict:
        guard = F.when(accident_is_malformed(), F.raise_error(F.lit("malformed accident hour, date or coordinate")))
        df = df.where(guard.otherwise(F.lit(True)))
    df = df.where(in_range_or_null(leading_integer("hrmn"), *VALID_HOURS))
    df = require(df, KEY)
    derived = {
        "lat": decimal_comma("lat"),
        "long": decimal_comma("long"),
        "heure": leading_integer("hrmn"),
        "date_accident": calendar_date("an", "mois", "jour"),
    }
    if columns is None:
        columns = [*ACCIDENT_ORDER, "heure", "date_accident"]
        order = ACCIDENT_ORDER
    else:
        columns = [c for c in columns if c != KEY]
        order = _order_through(ACCIDENT_ORDER, [r for c in columns for r in DERIVED_FROM.get(c, [c])])
    if order:
        kept = _merged(df.select(KEY, *order), F.col(KEY), lambda rows: first_per_key(rows, [KEY], order), few_repeats)
    else:
        kept = df.select(KEY).distinct()
    return kept.select(KEY, *[derived.get(c, F.col(c)).alias(c) for c in columns])


def _order_through(order: Sequence[str], needed: Sequence[str]) -> list[str]:
    """The columns of ``order`` up to the last one needed."""
    return list(order[: max((order.index(c) + 1 for c in needed), default=0)])


def clean_persons(raw: DataFrame, columns: Sequence[str] | None = None, few_repeats: bool = False) -> DataFrame:
    """Persons with a key and a recorded outcome, exact duplicate rows kept once.

    With ``columns``, only the key, the person's id and these are read and returned: rows
    with the same id are copies of one person.  ``few_repeats`` searches for copies as in :func:`clean_accidents`.
    """
    df = require(raw, KEY).where(one_of(F.col("grav"), VALID_OUTCOMES))
    df = df if columns is None else df.select(*dict.fromkeys([KEY, "id_usager", *columns]))
    return _merged(df, _copy_of(df), DataFrame.distinct, few_repeats)


def clean_roads(raw: DataFrame, columns: Sequence[str] | None = None, few_repeats: bool = False) -> DataFrame:
    """One road row per accident key: the first by the other columns in schema order.

    ``columns`` limits what is read and returned, and ``few_repeats`` what is shuffled, as for :func:`clean_accidents`.
    """
    df = require(raw, KEY)
    if columns is None:
        return _merged(df, F.col(KEY), lambda rows: first_per_key(rows, [KEY], ROAD_ORDER), few_repeats)
    order = _order_through(ROAD_ORDER, columns)
    return (first_per_key(df.select(KEY, *order), [KEY], order) if order else df.select(KEY).distinct()).select(KEY, *columns)


def clean_vehicles(raw: DataFrame, columns: Sequence[str] | None = None, few_repeats: bool = False) -> DataFrame:
    """Vehicles with a key, exact duplicate rows kept once.

    With ``columns``, only the key, the vehicle's id and these are read and returned: rows
    with the same id are copies of one vehicle.  ``few_repeats`` searches for copies as in :func:`clean_accidents`.
    """
    df = require(raw, KEY)
    df = df if columns is None else df.select(*dict.fromkeys([KEY, "id_vehicule", *columns]))
    return _merged(df, _copy_of(df), DataFrame.distinct, few_repeats)


def clean_all(raw: dict[str, DataFrame], strict: bool = False, few_repeats: bool = False) -> dict[str, DataFrame]:
    """The four cleaned tables by name."""
    return {
        "accidents": clean_accidents(raw["accidents"], strict=strict, few_repeats=few_repeats),
        "persons": clean_persons(raw["persons"], few_repeats=few_repeats),
        "roads": clean_roads(raw["roads"], few_repeats=few_repeats),
        "vehicles": clean_vehicles(raw["vehicles"], few_repeats=few_repeats),
    }


def audit(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Rows before and after cleaning for accidents, persons, roads and vehicles."""
    return cleaning_audit({name: (raw[name], clean[name]) for name in ("accidents", "persons", "roads", "vehicles")})


def rejected_accidents(raw: DataFrame, few_repeats: bool = False) -> DataFrame:
    """Raw accident rows that cleaning does not keep, with the first rule that removed each.

    Reasons: ``hour_out_of_range``, ``null_key``, ``duplicate_key``.  Raw rows equal
    cleaned rows plus the rows here; extra exact copies of a kept row appear once each.
    ``few_repeats`` searches for repeated keys first, as in :func:`clean_accidents`.
    """
    df = _with_raw_accident_key(raw).select(*ACCIDENTS.columns)
    hour = leading_integer("hrmn")
    reason = (
        F.when(hour.isNotNull() & ~hour.between(*VALID_HOURS), F.lit("hour_out_of_range"))
        .when(F.col(RAW_ACCIDENT_KEY).isNull(), F.lit("null_key"))
    )
    flagged = df.withColumn("reason", reason)
    valid = flagged.where(F.col("reason").isNull()).drop("reason")
    extra = beyond_first(apart(valid, F.col(RAW_ACCIDENT_KEY))[1] if few_repeats else valid, [RAW_ACCIDENT_KEY], ACCIDENT_ORDER)
    return flagged.where(F.col("reason").isNotNull()).unionByName(extra.withColumn("reason", F.lit("duplicate_key")))


def rejected_persons(raw: DataFrame, few_repeats: bool = False) -> DataFrame:
    """Raw person rows that cleaning does not keep: ``null_key``, ``invalid_grav`` or ``duplicate_row``.

    ``few_repeats`` searches for copies first, as in :func:`clean_accidents`.
    """
    df = raw.select(*PERSONS.columns)
    reason = (
        F.when(F.col(KEY).isNull(), F.lit("null_key"))
        .when(~one_of(F.col("grav"), VALID_OUTCOMES), F.lit("invalid_grav"))
    )
    flagged = df.withColumn("reason", reason)
    valid = flagged.where(F.col("reason").isNull()).drop("reason")
    extra = beyond_distinct(apart(valid, _copy_of(valid))[1] if few_repeats else valid)
    return flagged.where(F.col("reason").isNotNull()).unionByName(extra.withColumn("reason", F.lit("duplicate_row")))


def parse_audit(raw: DataFrame) -> DataFrame:
    """Per derived accident field: how many raw values are present and how many fail to parse.

    An hour that parses but lies outside 0-23 counts as parsed.  One scan, one row per field.
    """
    date_present = F.col("an").isNotNull() & F.col("mois").isNotNull() & F.col("jour").isNotNull()
    fields = {
        "heure": (F.col("hrmn").isNotNull(), leading_integer_is_malformed("hrmn")),
        "date_accident": (date_present, date_present & calendar_date_is_malformed("an", "mois", "jour")),
        "lat": (F.col("lat").isNotNull(), decimal_comma_is_malformed("lat")),
        "long": (F.col("long").isNotNull(), decimal_comma_is_malformed("long")),
    }
    aggs = []
    for name, (present, bad) in fields.items():
        aggs.append(F.count_if(present).alias(f"{name}__present"))
        aggs.append(F.count_if(bad).alias(f"{name}__unparsed"))
    totals = raw.agg(*aggs)
    stacked = ", ".join(f"'{n}', `{n}__present`, `{n}__unparsed`" for n in fields)
    return totals.selectExpr(f"stack({len(fields)}, {stacked}) as (field, n_present, n_unparsed)")


def raw_outcome_counts(raw_persons: DataFrame) -> DataFrame:
    """Raw person rows per outcome code (NULL a group) and whether the code is a recorded outcome."""
    counts = raw_persons.groupBy("grav").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("valid", one_of(F.col("grav"), VALID_OUTCOMES))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their
# names.  Tests compare the Spark plans above with it.

_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_HOUR_TEXT = f"trim(split_part(hrmn, ':', 1), {_BLANKS})"
_HOUR_SQL = f"CASE WHEN regexp_full_match({_HOUR_TEXT}, '[+-]?[0-9]+') THEN TRY_CAST({_HOUR_TEXT} AS INTEGER) END"


def _decimal_sql(column: str) -> str:
    text = f"trim(replace({column}, ',', '.'), {_BLANKS})"
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({text} AS DOUBLE) END")


_DATE_SQL = (
    "CASE WHEN an BETWEEN 1 AND 9999 AND mois BETWEEN 1 AND 12 AND jour BETWEEN 1 AND 31 "
    "THEN TRY_CAST(printf('%04d-%02d-%02d', an, mois, jour) AS DATE) END"
)
_ACCIDENT_ORDER_SQL = ", ".join(f'"{c}" ASC NULLS LAST' for c in ACCIDENT_ORDER)
_ROAD_ORDER_SQL = ", ".join(f'"{c}" ASC NULLS LAST' for c in ROAD_ORDER)

# Common table expressions defining the four cleaned tables.
CLEAN_TABLES_CTE = f"""
acc_hours AS (SELECT *, {_HOUR_SQL} AS heure FROM accidents),
acc_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Accident_Id ORDER BY {_ACCIDENT_ORDER_SQL}) AS rn
  FROM acc_hours WHERE (heure IS NULL OR heure BETWEEN 0 AND 23) AND Accident_Id IS NOT NULL),
clean_accidents AS (
  SELECT Accident_Id AS Num_Acc, jour, mois, an, hrmn, lum, dep, com, agg, "int", atm, col, adr,
         {_decimal_sql('lat')} AS lat, {_decimal_sql('long')} AS long, heure, {_DATE_SQL} AS date_accident
  FROM acc_ranked WHERE rn = 1),
clean_persons AS (SELECT DISTINCT * FROM persons WHERE Num_Acc IS NOT NULL AND grav IN (1, 2, 3, 4)),
road_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Num_Acc ORDER BY {_ROAD_ORDER_SQL}) AS rn
  FROM roads WHERE Num_Acc IS NOT NULL),
clean_roads AS (SELECT * EXCLUDE (rn) FROM road_ranked WHERE rn = 1),
clean_vehicles AS (SELECT DISTINCT * FROM vehicles WHERE Num_Acc IS NOT NULL)"""

CLEAN_ACCIDENTS_SQL = f"WITH {CLEAN_TABLES_CTE} SELECT * FROM clean_accidents"
CLEAN_PERSONS_SQL = f"WITH {CLEAN_TABLES_CTE} SELECT * FROM clean_persons"
CLEAN_ROADS_SQL = f"WITH {CLEAN_TABLES_CTE} SELECT * FROM clean_roads"
CLEAN_VEHICLES_SQL = f"WITH {CLEAN_TABLES_CTE} SELECT * FROM clean_vehicles"


def exact_percent_sql(numerator: str, denominator: str) -> str:
    """DuckDB form of :func:`crashlens.functions.rates.exact_percent` for non-negative counts."""
    return (f"CASE WHEN {denominator} > 0 THEN "
            f"((20000 * {numerator} + {denominator}) // (2 * {denominator})) / 100.0 END")


CLEANING_AUDIT_SQL = f"""WITH {CLEAN_TABLES_CTE},
counts AS (
  SELECT 'accidents' AS table_name, (SELECT count(*) FROM accidents) AS n_raw, (SELECT count(*) FROM clean_accidents) AS n_clean
  UNION ALL SELECT 'persons', (SELECT count(*) FROM persons), (SELECT count(*) FROM clean_persons)
  UNION ALL SELECT 'roads', (SELECT count(*) FROM roads), (SELECT count(*) FROM clean_roads)
  UNION ALL SELECT 'vehicles', (SELECT count(*) FROM vehicles), (SELECT count(*) FROM clean_vehicles))
SELECT table_name, n_raw, n_clean, n_raw - n_clean AS n_dropped,
       {exact_percent_sql('(n_raw - n_clean)', 'n_raw')} AS pct_dropped
FROM counts"""

REJECTED_ACCIDENTS_SQL = f"""WITH acc_hours AS (SELECT *, {_HOUR_SQL} AS heure FROM accidents),
flagged AS (
  SELECT *, CASE WHEN heure IS NOT NULL AND heure NOT BETWEEN 0 AND 23 THEN 'hour_out_of_range'
                 WHEN Accident_Id IS NULL THEN 'null_key' END AS reason
  FROM acc_hours),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Accident_Id ORDER BY {_ACCIDENT_ORDER_SQL}) AS rn
  FROM flagged WHERE reason IS NULL)
SELECT * EXCLUDE (heure) FROM flagged WHERE reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (heure, rn, reason), 'duplicate_key' AS reason FROM ranked WHERE rn > 1"""

_PERSON_COLUMNS_SQL = ", ".join(f'"{c}"' for c in PERSONS.columns)
REJECTED_PERSONS_SQL = f"""WITH flagged AS (
  SELECT *, CASE WHEN Num_Acc IS NULL THEN 'null_key'
                 WHEN grav IS NULL OR grav NOT IN (1, 2, 3, 4) THEN 'invalid_grav' END AS reason
  FROM persons),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_PERSON_COLUMNS_SQL}) AS rn FROM flagged WHERE reason IS NULL)
SELECT * FROM flagged WHERE reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (rn, reason), 'duplicate_row' AS reason FROM ranked WHERE rn > 1"""

ACCIDENT_PARSE_AUDIT_SQL = f"""WITH parsed AS (
  SELECT hrmn, lat, long, {_HOUR_SQL} AS heure, an IS NOT NULL AND mois IS NOT NULL AND jour IS NOT NULL AS date_present,
         {_DATE_SQL} AS date_accident, {_decimal_sql('lat')} AS lat_value, {_decimal_sql('long')} AS long_value
  FROM accidents)
SELECT 'heure' AS field, count(*) FILTER (WHERE hrmn IS NOT NULL) AS n_present,
       count(*) FILTER (WHERE hrmn IS NOT NULL AND heure IS NULL) AS n_unparsed FROM parsed
UNION ALL SELECT 'date_accident', count(*) FILTER (WHERE date_present),
       count(*) FILTER (WHERE date_present AND date_accident IS NULL) FROM parsed
UNION ALL SELECT 'lat', count(*) FILTER (WHERE lat IS NOT NULL),
       count(*) FILTER (WHERE lat IS NOT NULL AND lat_value IS NULL) FROM parsed
UNION ALL SELECT 'long', count(*) FILTER (WHERE long IS NOT NULL),
       count(*) FILTER (WHERE long IS NOT NULL AND long_value IS NULL) FROM parsed"""

PERSON_OUTCOME_COUNTS_SQL = """SELECT grav, count(*) AS n_rows, coalesce(grav IN (1, 2, 3, 4), false) AS valid
FROM persons GROUP BY grav"""
