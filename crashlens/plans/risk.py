"""How likely an accident is to have killed or badly hurt someone, judged by everything but the injuries.

All that is recorded about an accident becomes a set of short texts such as ``road.catr=3`` or
``vehicle.catv=33``: codes of the accident and its road, codes that any of its vehicles or
persons has, and how many of them there were.  A gap is a text of its own, and one that the model has not met
counts for nothing, so new codes need no new model.  The set is bounded by the code lists, however many
persons an accident has.

Codes that most accidents have are told by their absence.  The model is the same, but far fewer codes are left
of each accident, and the time to fit it grows with their square.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.plans.facts import KEY, person_outcomes
from crashlens.sources.tables import kept

ACCIDENT_CODES = {"hour": "heure", "month": "month(date_accident)", "weekday": "weekday(date_accident)", "dep": "dep", "lum": "lum",
                  "agg": "agg", "int": "`int`", "atm": "atm", "col": "col"}
ROAD_CODES = {c: c for c in ("catr", "circ", "nbv", "vosp", "prof", "plan", "surf", "infra", "situ", "vma")}
VEHICLE_CODES = {c: c for c in ("catv", "obs", "obsm", "choc", "manv", "motor")}
PERSON_CODES = {"born": "an_nais div 10", **{c: c for c in ("place", "catu", "sexe", "trajet", "secu1", "locp", "actp", "etatp")}}

FOLDS = 5
# A fit solves equations with a row for each code, and takes 4,096 at most.
MAX_CODES = 4_000
# A weight is held back as if this many accidents spoke against it.
CAUTION = 100.0
# Stands for a gap among whole numbers.
NONE = -(2**63)


def _code(table: str, name: str, value: str) -> Column:
    return F.concat(F.lit(f"{table}.{name}="), F.coalesce(F.expr(value).cast("string"), F.lit("none")))


def _number(table: str, count: str) -> Column:
    """The count itself up to 8; larger ones by powers of two."""
    size = F.when(F.col(count) <= 8, F.col(count)).otherwise(F.pow(F.lit(2.0), F.ceil(F.log2(count)))).cast("long")
    return F.concat(F.lit(f"{table}.number="), F.coalesce(size, F.lit(0)).cast("string"))


def _codes_of_many(rows: DataFrame, table: str, codes: dict[str, str]) -> DataFrame:
    """Per accident: the number of its rows, and every code that any of them has.  Codes are whole numbers."""
    sets = [F.collect_set(F.coalesce(F.expr(value).cast("long"), F.lit(NONE))).alias(name) for name, value in codes.items()]

    def texts(name: str) -> Column:
        return F.transform(name, lambda code: F.concat(F.lit(f"{table}.{name}="), F.when(code == NONE, "none").otherwise(code.cast("string"))))

    return rows.groupBy(KEY).agg(F.count("*").alias(f"{table}_rows"), *sets).select(
        KEY, f"{table}_rows", F.concat(*[texts(name) for name in codes]).alias(f"{table}_codes"))


def accident_evidence(clean: dict[str, DataFrame]) -> DataFrame:
    """``Num_Acc`` and ``evidence`` of each cleaned accident that has a cleaned person.

    ``clean`` holds the four cleaned tables by name.  Outcomes of persons are not looked at.
    """
    accidents = clean["accidents"].select(KEY, F.array(*[_code("accident", *c) for c in ACCIDENT_CODES.items()]).alias("accident_codes"))
    roads = clean["roads"].select(KEY, F.array(*[_code("road", *c) for c in ROAD_CODES.items()]).alias("road_codes"))
    joined = (accidents.join(_codes_of_many(clean["persons"], "person", PERSON_CODES), KEY)
              .join(_codes_of_many(clean["vehicles"], "vehicle", VEHICLE_CODES), KEY, "left").join(roads, KEY, "left"))
    found = [F.coalesce(f"{table}_codes", F.array().cast("array<string>")) for table in ("accident", "road", "vehicle", "person")]
    return joined.select(KEY, F.concat(*found, F.array(_number("person", "person_rows"), _number("vehicle", "vehicle_rows"))).alias("evidence"))


def known_outcomes(clean: dict[str, DataFrame]) -> DataFrame:
    """The evidence of each accident with ``is_serious``: whether anyone was killed or taken to hospital."""
    serious = person_outcomes(clean["persons"]).select(KEY, (F.col("n_killed") + F.col("n_hospitalised") > 0).alias("is_serious"))
    return accident_evidence(clean).join(serious, KEY)


def code_vectors(accidents: DataFrame) -> PipelineModel | None:
    """Turns ``evidence`` into the vector ``codes``; None without any accident.  Outcomes are not looked at."""
    n = accidents.count()
    if n == 0:
        return None
    counts = accidents.select(F.explode("evidence").alias("code")).groupBy("code").count().orderBy(F.desc("count"), "code").limit(MAX_CODES).collect()
    common = [r["code"] for r in counts if 2 * r["count"] > n]
    usual = "array(" + ", ".join(f"cast(X'{code.encode().hex()}' AS string)" for code in common) + ")"
    usual = usual if common else "cast(array() AS array<string>)"
    unusual = SQLTransformer(statement=f"SELECT *, concat(array_except(evidence, {usual}), transform(array_except({usual}, evidence), "
                                       "code -> concat('not ', code))) AS unusual FROM __THIS__")
    names = [f"not {code}" for code in common] + [r["code"] for r in counts[len(common):]]
    vectors = CountVectorizerModel.from_vocabulary(names, inputCol="unusual", outputCol="codes")
    return PipelineModel([unusual, vectors.setBinary(True)])


def _fit(accidents: DataFrame, caution: float) -> tuple[GeneralizedLinearRegressionModel | None, int]:
    """A model of ``is_serious`` by ``codes``, and the number of accidents behind it; no model without any."""
    n, serious = accidents.agg(F.count("*"), F.count_if("is_serious")).first()
    if n == 0:
        return None, 0
    # The fit weighs caution against the mean over accidents, each counted by how open its outcome is.
    open_outcomes = (serious + 1) * (n - serious + 1) / (n + 2)
    # Each step squares the error, so one of this size is the last that matters.
    model = GeneralizedLinearRegression(family="binomial", featuresCol="codes", labelCol="label", regParam=caution / open_outcomes, tol=1e-3)
    return model.fit(accidents.select("codes", F.col("is_serious").cast("double").alias("label"))), n


def fit_risk(outcomes: DataFrame, caution: float = CAUTION) -> PipelineModel | None:
    """A model of ``is_serious`` by ``evidence``; None without any accident to learn from."""
    vectors = code_vectors(outcomes)
    return None if vectors is None else PipelineModel([*vectors.stages, _fit(vectors.transform(outcomes), caution)[0]])


def with_risk(accidents: DataFrame, model: PipelineModel | GeneralizedLinearRegressionModel | None, margin: float = 1e-6) -> DataFrame:
    """Add ``risk``, at least ``margin`` away from 0 and 1; it is 0.5 without a model.

    ``accidents`` needs the column ``evidence``, as :func:`accident_evidence` gives it, and may be new ones.
    """
    if model is None:
        return accidents.withColumn("risk", F.lit(0.5))
    scored = model.transform(accidents).withColumn("risk", F.greatest(F.lit(margin), F.least(F.lit(1 - margin), "prediction")))
    return scored.select(*accidents.columns, "risk")


def serious_accident_risk(clean: dict[str, DataFrame], model_path: str) -> DataFrame:
    """Each accident's risk by a model that has not seen it, beside what happened.

    Accidents are dealt to five folds by their key, and a fold is judged by a model of the other four.
    A model of all accidents is stored at ``model_path``, for new ones: load it with ``PipelineModel.load``
    and pass it to :func:`with_risk`.  Without accidents, none is stored.
    """
    fold = F.pmod(F.col(KEY), F.lit(FOLDS)).cast("int")
    outcomes = kept(known_outcomes(clean).withColumn("fold", fold), "accident-evidence")
    vectors = code_vectors(outcomes)
    if vectors is None:
        return with_risk(outcomes, None).select(KEY, "fold", "is_serious", "risk")
    # A code that only the judged fold has is in these vectors, too, but gets no weight from the others.
    encoded = kept(vectors.transform(outcomes).select(KEY, "fold", "is_serious", "codes"), "accident-codes")
    PipelineModel([*vectors.stages, _fit(encoded, CAUTION)[0]]).write().save(model_path)
    judged = []
    for number in range(FOLDS):
        model, n = _fit(encoded.where(F.col("fold") != number), CAUTION)
        # Where all others ended alike, that many accidents still leave some doubt.
        judged.append(with_risk(encoded.where(F.col("fold") == number), model, 1 / (n + 2)))
    return reduce(DataFrame.unionByName, judged).select(KEY, "fold", "is_serious", "risk")
