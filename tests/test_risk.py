"""Risk of a serious accident: quality on the test tables, and gaps and new codes on made-up rows."""

import numpy as np
from pyspark.ml import PipelineModel

from crashlens.plans.risk import accident_evidence, code_vectors, fit_risk, serious_accident_risk, with_risk
from crashlens.plans.cleaning import clean_all
from crashlens.sources.schemas import ACCIDENTS, PERSONS, ROADS, VEHICLES
from crashlens.sources.tables import read_raw
from tests.conftest import tables


def clean(spark, persons, dark=lambda k: 1):
    """Cleaned tables of made-up accidents 0 to 99, with (accident key, outcome) of persons; no roads or vehicles."""
    return clean_all({
        "accidents": spark.createDataFrame([(k, 1, 2, 2022, "08:10", dark(k), *[None] * 9) for k in range(100)], ACCIDENTS.schema),
        "roads": spark.createDataFrame([], ROADS.schema), "vehicles": spark.createDataFrame([], VEHICLES.schema),
        "persons": spark.createDataFrame([(k, f"p{i}", None, None, None, None, g, *[None] * 9) for i, (k, g) in enumerate(persons)], PERSONS.schema)})


def test_better_than_the_mean_and_calibrated(spark, workdir):
    raw = {name: read_raw(spark, tables("sf0.01"), name) for name in ("accidents", "roads", "vehicles", "persons")}
    rows = serious_accident_risk(clean_all(raw), f"{workdir}/model").toPandas()
    happened, risk, fold = rows["is_serious"].to_numpy(float), rows["risk"].to_numpy(), rows["fold"].to_numpy()
    assert rows["Num_Acc"].is_unique and (fold == rows["Num_Acc"] % 5).all()
    share = np.array([happened[fold != f].mean() for f in range(5)])[fold]

    def loss(p):
        return -np.log(np.where(happened == 1, p, 1 - p)).mean()

    assert loss(risk) < 0.95 * loss(share)
    for part in np.array_split(np.argsort(risk), 5):
        assert abs(risk[part].mean() - happened[part].mean()) < 0.05


def test_stored_model_judges_new_accidents_with_gaps_and_new_codes(spark, workdir):
    known = clean(spark, [(k, 2 if k % 2 else 1) for k in range(100)], dark=lambda k: 5 if k % 2 else 1)
    serious_accident_risk(known, f"{workdir}/model").collect()
    new = clean(spark, [(k, 1) for k in range(4)], dark={0: 1, 1: 5, 2: 77}.get)
    judged = with_risk(accident_evidence(new), PipelineModel.load(f"{workdir}/model")).orderBy("Num_Acc").collect()
    light, dark, new_code, gap = (r["risk"] for r in judged)
    assert light < new_code < dark and light < gap < dark


def test_same_outcome_everywhere_one_accident_and_none(spark, workdir):
    alike = serious_accident_risk(clean(spark, [(k, 2) for k in range(100)]), f"{workdir}/a").collect()
    assert len(alike) == 100 and all(r["is_serious"] and 0.9 < r["risk"] < 1 for r in alike)
    single = serious_accident_risk(clean(spark, [(7, 1)]), f"{workdir}/b").collect()
    assert [tuple(r) for r in single] == [(7, 2, False, 0.5)]
    assert serious_accident_risk(clean(spark, []), f"{workdir}/c").collect() == []
    assert fit_risk(spark.createDataFrame([], "evidence array<string>, is_serious boolean")) is None


def test_codes_of_most_accidents_are_told_by_their_absence(spark):
    rows = [(i, ["lum=1", "dep='\\"]) for i in range(8)] + [(8, ["lum=1", "dep=2"]), (9, ["lum=5", "dep='\\"])]
    accidents = spark.createDataFrame(rows, "Num_Acc long, evidence array<string>")
    found = {r["Num_Acc"]: (set(r["unusual"]), r["codes"].numNonzeros()) for r in code_vectors(accidents).transform(accidents).collect()}
    assert found == {i: (set(), 0) for i in range(8)} | {
        8: ({"not dep='\\", "dep=2"}, 2), 9: ({"not lum=1", "lum=5"}, 2)}
