"""Small raw files with every kind of defect, read through the typed text reader.

All rows below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from crashlens.plans import reports
from crashlens.plans.cleaning import (
    MalformedInputError,
    audit,
    check_accidents_well_formed,
    clean_accidents,
    clean_all,
    rejected_accidents,
    rejected_persons,
)
from crashlens.plans.facts import accident_outcomes, person_facts
from crashlens.sources.tables import load_bronze

ACCIDENTS = """Accident_Id;jour;mois;an;hrmn;lum;dep;com;agg;int;atm;col;adr;lat;long
1;2;1;2022;02:15;3;01;01001;1;1;5;6;Allée des Prés;46,1500;4,9200
2;7;1;2022;17:30;1;2A;2A004;2;1;2;3;;41,9200;8,7300
2;7;1;2022;17:30;1;2A;2A004;2;1;1;3;;41,9200;8,7300
3;7;1;2022;;1;13;13055;2;1;1;2;Quai;43,3000;-5,3700
4;8;1;2022;24:00;1;13;13055;2;1;1;2;Quai;43,3000;5,3700
;8;1;2022;10:00;1;13;13055;2;1;1;2;Quai;43,3000;5,3700
5;30;2;2022;xx:10;1;988;98818;1;1;;6;RT1;n/a;166,4500
6;8;1;2022;23:59;3;59;59350;2;1;2;1;Rue;50,6300;3,0600
"""

ROADS = """Num_Acc;catr;voie;v1;v2;circ;nbv;vosp;prof;pr;pr1;plan;lartpc;larrout;surf;infra;situ;vma
1;3;D1;0;;2;2;0;1;;;1;;5,5;2;0;1;80
2;4;C2;0;;2;2;0;1;;;1;;6;1;0;1;30
2;3;D2;0;;2;2;0;1;;;1;;6;1;0;1;50
3;3;D3;0;;2;2;0;1;;;1;;6;;0;1;
;1;A7;0;;3;3;0;1;;;1;;9;1;0;1;130
"""

VEHICLES = """Num_Acc;id_vehicule;num_veh;senc;catv;obs;obsm;choc;manv;motor;occutc
1;v1;A01;1;7;0;2;1;1;1;
1;v1;A01;1;7;0;2;1;1;1;
2;v2;A01;1;7;0;2;1;1;1;
2;v3;B01;2;1;0;2;3;1;5;
;v7;A01;1;7;0;2;1;1;1;
"""

PERSONS = """Num_Acc;id_usager;id_vehicule;num_veh;place;catu;grav;sexe;an_nais;trajet;secu1;secu2;secu3;locp;actp;etatp
1;u1;v1;A01;1;1;2;1;1980;5;1;0;0;0;0;0
1;u2;v1;A01;2;2;3;2;1985;5;1;0;0;0;0;0
1;u2;v1;A01;2;2;3;2;1985;5;1;0;0;0;0;0
2;u3;v2;A01;1;1;1;1;1990;1;1;0;0;0;0;0
2;u4;v2;A01;2;2;2;2;1950;1;1;0;0;0;0;0
2;u5;v3;B01;1;1;4;1;2001;1;2;0;0;0;0;0
3;u6;v4;A01;1;1;4;2;1975;5;1;0;0;0;A;0
3;u7;v4;A01;2;2;0;1;;5;1;0;0;0;0;0
4;u8;v5;A01;1;1;2;1;1966;5;1;0;0;0;0;0
5;u9;v6;A01;1;1;3;1;1999;5;1;0;0;0;0;0
;u10;v7;A01;1;1;2;1;1970;5;1;0;0;0;0;0
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("bronze")
    for name, text in (("accidents", ACCIDENTS), ("roads", ROADS), ("vehicles", VEHICLES), ("persons", PERSONS)):
        (folder / f"{name}.csv").write_bytes(text.encode("iso-8859-1"))
    return load_bronze(spark, str(folder), fmt="csv")


@pytest.fixture(scope="module")
def clean(raw):
    return clean_all(raw)


@pytest.fixture(scope="module")
def outcomes(clean):
    return accident_outcomes(clean["accidents"], clean["persons"])


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((v is None, v) for v in r))


def test_reader_binds_by_position_and_nulls_bad_fields(raw):
    acc = {r["Num_Acc"]: r for r in raw["accidents"].collect() if r["Num_Acc"] is not None}
    assert acc[1]["adr"] == "Allée des Prés" and acc[1]["dep"] == "01"
    assert acc[5]["atm"] is None
    road = raw["roads"].where("Num_Acc = 1").first()
    assert road["larrout"] is None and road["vma"] == 80
    assert raw["persons"].where("id_usager = 'u6'").first()["actp"] is None


def test_audit_counts(raw, clean):
    got = {r["table_name"]: tuple(r)[1:] for r in audit(raw, clean).collect()}
    assert got == {
        "accidents": (8, 5, 3, 37.5),
        "roads": (5, 3, 2, 40.0),
        "vehicles": (5, 3, 2, 40.0),
        "persons": (11, 8, 3, 27.27),
    }


def test_clean_accidents(clean):
    acc = {r["Num_Acc"]: r for r in clean["accidents"].collect()}
    assert sorted(acc) == [1, 2, 3, 5, 6]
    assert acc[2]["atm"] == 1  # first version by the other columns
    assert acc[3]["heure"] is None and acc[5]["heure"] is None
    assert acc[5]["date_accident"] is None and acc[5]["lat"] is None and acc[5]["long"] == 166.45
    assert acc[1]["lat"] == 46.15 and str(acc[1]["date_accident"]) == "2022-01-02"


def test_strict_cleaning_fails_before_and_during_a_job(raw):
    with pytest.raises(MalformedInputError):
        check_accidents_well_formed(raw["accidents"])
    with pytest.raises(Exception, match="malformed"):
        clean_accidents(raw["accidents"], strict=True).collect()
    well_formed = raw["accidents"].where(F.col("Num_Acc") != 5)
    check_accidents_well_formed(well_formed)
    assert clean_accidents(well_formed, strict=True).count() == 4


def test_quarantine_law(raw, clean):
    acc = rejected_accidents(raw["accidents"])
    assert sorted(r["reason"] for r in acc.collect()) == ["duplicate_key", "hour_out_of_range", "null_key"]
    assert acc.count() + clean["accidents"].count() == raw["accidents"].count()
    per = rejected_persons(raw["persons"])
    assert sorted((r["id_usager"], r["reason"]) for r in per.collect()) == [
        ("u10", "null_key"), ("u2", "duplicate_row"), ("u7", "invalid_grav")]


def test_person_facts_lose_orphans(clean):
    facts = person_facts(clean["accidents"], clean["persons"])
    assert facts.count() == 7
    assert facts.where("grav = 2").count() == 2


def test_severity_by_weather(outcomes):
    assert rows(reports.severity_by_weather(outcomes), "atm", "n_persons", "n_killed", "pct_killed") == [
        (1, 4, 1, 25.0), (5, 2, 1, 50.0), (None, 1, 0, 0.0)]


def test_road_category_profile(outcomes, clean):
    got = reports.road_category_profile(reports.with_roads(outcomes, clean["roads"])).collect()
    assert [tuple(r) for r in got] == [(3, 6, 62.0, 2, 33.33)]


def test_department_ranking(outcomes):
    got = [tuple(r) for r in reports.department_death_ranking(outcomes).collect()]
    assert got == [("01", 2, 1, 1, 1, 50.0), ("2A", 3, 1, 0, 1, 100.0), ("13", 1, 0, 0, 3, 100.0),
                   ("988", 1, 0, 1, 3, 100.0)]


def test_time_profiles(outcomes):
    assert [tuple(r) for r in reports.hourly_profile(outcomes).collect()] == [
        (None, 2, 0, 0.0, 2), (2, 2, 1, 50.0, 2), (17, 3, 1, 33.33, 1)]
    assert [tuple(r) for r in reports.weekday_profile(outcomes).collect()] == [
        (None, 1, 0, 0.0), (1, 2, 1, 50.0), (6, 4, 1, 25.0)]
    assert [tuple(r) for r in reports.weekday_hour_grid(outcomes).collect()] == [
        (None, None, 1, 0), (1, 2, 2, 1), (6, None, 1, 0), (6, 17, 3, 1)]


def test_department_road_counts_do_not_depend_on_the_join_strategy(clean):
    expected = [("01", 3, 1), ("13", 3, 1), ("2A", 3, 1)]
    for hint in (None, "broadcast", "merge", "shuffle_hash"):
        got = reports.department_road_counts(clean["accidents"], clean["roads"], hint=hint)
        assert rows(got, "dep", "catr", "n_accidents") == expected


def test_mean_code(outcomes):
    got = {(r[0], r[1]): (r[2], round(r[3], 4)) for r in reports.department_weather_mean_code(outcomes).collect()}
    assert got == {("01", 5): (2, 2.5), ("13", 1): (1, 4.0), ("2A", 1): (3, 2.3333), ("988", None): (1, 3.0)}


def test_accidents_without_persons_still_count_as_accidents(clean):
    got = rows(reports.accident_counts(clean["accidents"], clean["persons"], "dep", True), "*")
    assert got == [("01", 1, 1, 2), ("13", 1, 0, 1), ("2A", 1, 1, 3), ("59", 1, 0, 0), ("988", 1, 0, 1)]


def test_empty_table_audit_has_null_rate(spark, raw):
    empty = {name: df.limit(0) for name, df in raw.items()}
    got = {r["table_name"]: tuple(r)[1:] for r in audit(empty, clean_all(empty)).collect()}
    assert got["accidents"] == (0, 0, 0, None)


def test_zero_deaths_give_null_shares(spark, clean):
    no_deaths = clean["persons"].where("grav <> 2")
    ranking = reports.department_death_ranking(accident_outcomes(clean["accidents"], no_deaths))
    assert {r["pct_cumulative"] for r in ranking.collect()} == {None}
    assert reports.departments_covering_half_of_deaths(ranking).count() == 0


def test_read_raw_csv_keeps_leading_zero(raw):
    assert raw["accidents"].where("dep = '01'").count() == 1
