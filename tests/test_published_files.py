"""One command takes published files to silver and gold.  The records are made up for the test."""

from crashlens.__main__ import main
from crashlens.sources.schemas import RAW_TABLES
from crashlens.sources.tables import load_published_files, read_silver

RECORDS = {
    "accidents": {"Accident_Id": 202200000001, "jour": 7, "mois": 3, "an": 2022, "hrmn": "08:15", "atm": 1, "dep": "01",
                  "adr": '" Rue ""A; B""\nNord "', "lat": "45,5", "long": "5,25"},
    "roads": {"Num_Acc": 202200000001, "catr": 3, "surf": 2, "vma": 80},
    "vehicles": {"Num_Acc": 202200000001, "id_vehicule": "1", "catv": 7},
    "persons": {"Num_Acc": 202200000001, "id_usager": "9", "id_vehicule": "1", "grav": 2},
}


def test_files_to_reports(spark, tmp_path):
    for name, spec in RAW_TABLES.items():
        values = [str(RECORDS[name].get(c, "")) for c in spec.schema.names]
        (tmp_path / f"{name}-x.csv").write_text(";".join(spec.schema.names) + "\n" + ";".join(values) + "\n", encoding="utf-8")
    silver, gold, sizes = (str(tmp_path / n) for n in ("silver", "gold", "sizes"))
    names = [a for name in RAW_TABLES for a in ("--file", f"{name}={name}-x.csv")]
    for _ in range(2):
        main(["published_files", str(tmp_path), "--silver", silver, "--gold", gold, "--encoding", "UTF-8", "--output", sizes, *names])
    found = {(r["layer"], r["table_name"]): r["n_rows"] for r in spark.read.parquet(sizes).collect()}
    assert len(found) == 10 and set(found.values()) == {1}
    accident = read_silver(spark, silver, "accidents").first()
    assert (accident["adr"], accident["dep"], accident["lat"], accident["heure"]) == (' Rue "A; B"\nNord ', "01", 45.5, 8)
    weather = spark.read.parquet(f"{gold}/severity_by_weather").first()
    assert tuple(weather) == (1, 1, 1, 100.0)


def test_files_without_broken_lines_are_split(spark, tmp_path):
    for name, spec in RAW_TABLES.items():
        row = ";".join(str(RECORDS[name].get(c, "")) for c in spec.schema.names)
        (tmp_path / f"{name}.csv").write_text(";".join(spec.schema.names) + "\n" + (row + "\n") * 2000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        loaded = load_published_files(spark, str(tmp_path), {name: f"{name}.csv" for name in RAW_TABLES})
        assert {name: df.count() for name, df in loaded.items()} == dict.fromkeys(RAW_TABLES, 2000)
        assert loaded["persons"].rdd.getNumPartitions() > 1 and loaded["accidents"].rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
