"""Label repair, provenance, implausible values and map files on rows made up for the tests."""

import datetime
import json
import random
from pathlib import Path

from pyspark.sql import functions as F

from tidystats.operators.labels import close_texts, fold_text, repair_labels
from tidystats.operators.versions import source_published
from tidystats.plans import jobs
from tidystats.plans.provenance import figure_sources
from tidystats.plans.spec import ARCHIVE
from tidystats.schemas import REGIONS
from tidystats.sources.boundaries import boundary_files, write_collections
from tidystats.sources.tables import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_labels_equal_a_comparison_with_every_candidate(spark):
    rng = random.Random(5)
    names = ["Kreis Süd", "Kreis Sued", "Bad Au", "Au", "", "Ü", "Straßen-Dorf", "Kreis Nord", "Kreis Mord"] + [
        "".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(40)]
    members = list(dict.fromkeys(names))
    labels = [" KREIS-SÜD ", "Kreis Süd", "strassen dorf", "Kreis Rord", "x" * 50_000, "...", "a"] + [
        "".join(rng.choices("abcd ", k=rng.randint(0, 8))) for _ in range(60)]
    labels = list(dict.fromkeys(labels))
    got = repair_labels(spark.createDataFrame([(name, 1) for name in labels], "label string, extra int"),
                        spark.createDataFrame([(name, f"K{i}") for i, name in enumerate(members)], "region string, code string"))
    want = {}
    for label in labels:
        far = [(edits(fold_text(label), fold_text(name)), name) for name in members if abs(len(fold_text(label)) - len(fold_text(name))) < 3]
        least = min((d for d, _ in far), default=9)
        near = [name for d, name in far if d == least] if least <= 2 else []
        only = near[0] if len(near) == 1 else None
        want[label] = (1, least if near else None, len(near), only, f"K{members.index(only)}" if near[1:] == [] and near else None)
    assert {row["label"]: tuple(row)[1:] for row in got.collect()} == want


def test_variants_of_labels_are_never_broadcast(spark, capsys):
    texts = spark.range(9).select(F.concat(F.lit("kreis "), F.col("id").cast("string")).alias("text"))
    found = close_texts(texts, texts.withColumnRenamed("text", "candidate"))
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [variant" in plan and "BroadcastHashJoin [variant" not in plan
    assert found.count() == 81


OBS = ("table_code string, region string, dimension_1 string, dimension_2 string, measure string, year int, unit string, "
       "value double, source_path string, row_no int")


def obs(table, region, measure, value, path, row_no, year=2023, unit="Anzahl"):
    return table, region, ARCHIVE.total_pin, None, measure, year, unit, value, path, row_no


def test_provenance(spark):
    beds, staff = ARCHIVE.beds_measure, ARCHIVE.staffing_measures["fte_nursing"]
    national = ARCHIVE.national_measures["beds"]
    rows = [
        # the largest value stands in two workbooks and twice in the newer one; the newest workbook has a smaller one
        *[obs(ARCHIVE.capacity_table, "North", beds, *r) for r in
          ((10.0, "a", 1), (10.0, "b", 7), (10.0, "b", 3), (8.0, "c", 1), (None, "d", 1))],
        obs(ARCHIVE.staffing_table, "North", staff, 2.0, "unlisted", 4),
        obs(ARCHIVE.capacity_table, "South", beds, 5.0, "a", 9),  # has no staff rows, so no staffing figures
        obs(ARCHIVE.capacity_table, "Nowhere", beds, 99.0, "a", 9),
        obs(ARCHIVE.national_table, ARCHIVE.national_region, national, 7.0, "a", 2, year=None),
        obs(ARCHIVE.national_table, ARCHIVE.national_region, national, 7.0, "a", 2, unit="other"),
    ]
    days = {"a": 1, "b": 2, "c": 3, "d": 4}
    releases = spark.createDataFrame([(p, datetime.datetime(2024, m, d)) for p, d in days.items() for m in (1, 1, 6)],
                                     "source_path string, published_at timestamp")
    regions = spark.createDataFrame([("North", "N", "North", 10), ("South", "S", "South", 10)], REGIONS)
    got = {tuple(row) for row in figure_sources(spark.createDataFrame(rows, OBS), regions, source_published(releases)).collect()}
    north = ("beds", 10.0, "b", 3, 4, 8.0, True)
    assert got == {("capacity_by_region", 2023, "N", *north), ("staffing_by_region", 2023, "N", *north),
                   ("staffing_by_region", 2023, "N", "fte_nursing", 2.0, "unlisted", 4, 1, 2.0, False),
                   ("capacity_by_region", 2023, "S", "beds", 5.0, "a", 9, 1, 5.0, False),
                   ("national_trends", None, None, "beds", 7.0, "a", 2, 1, 7.0, False)}


def test_map_files(spark, sf0001, tmp_path):
    rows = jobs.map_export(spark, sf0001, str(tmp_path))
    shapes = {row["feature_id"]: row["geometry"] for row in read_table(spark, sf0001, "boundaries").collect()}
    wanted = {}
    for row in rows.collect():
        wanted.setdefault(row["metric"], {})[row["feature_id"]] = row.asDict()
    jobs.map_export(spark, sf0001, str(tmp_path))  # replaces the first
    for metric, features in wanted.items():
        file, = Path(tmp_path, "maps", f"metric={metric}").glob("*.txt")
        collection = json.loads(file.read_text())
        assert collection["type"] == "FeatureCollection" and len(collection["features"]) == len(shapes)
        for feature in collection["features"]:
            held = feature["properties"]
            assert {"metric": metric, **held} == features[held["feature_id"]]
            assert feature["geometry"] == (json.loads(shapes[held["feature_id"]]) if shapes[held["feature_id"]] else None)
    back = boundary_files(spark, str(tmp_path / "maps"), glob="*.txt")
    assert back.count() == 3 * len(shapes)


def test_texts_in_map_files(spark, tmp_path):
    rows = spark.createDataFrame([("m", i, name, None) for i, name in enumerate(['a "b"', "ü\n", None])], "metric string, id int, name string, geometry string")
    write_collections(rows.repartition(3), str(tmp_path / "maps"), "metric", "id", {"name": F.col("name")})
    file, = (tmp_path / "maps" / "metric=m").glob("*.txt")
    assert [f["properties"]["name"] for f in json.loads(file.read_text())["features"]] == ['a "b"', "ü\n", None]
