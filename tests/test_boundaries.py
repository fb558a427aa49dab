"""Boundary files and geometry: rings, label points, extent and issues.

The feature collection is made up for the test: a polygon with a hole, a
multipolygon with an empty part, a point, a polygon with no coordinates, a
null geometry, an open ring and a name that is not a region.
"""

import json

import pytest

from tidystats.operators import geo as G
from tidystats.schemas import REGIONS
from tidystats.sources.boundaries import boundary_files

SQUARE = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
HOLE = [[1, 1], [2, 1], [2, 2], [1, 1]]
SMALL = [[5, 5], [6, 5], [6, 6], [5, 6], [5, 5]]
BIG4 = [[10, 10], [20, 10], [20, 20], [10, 10]]


def feature(name, geometry):
    return {"type": "Feature", "properties": {"name": name}, "geometry": geometry}


COLLECTION = {"type": "FeatureCollection", "features": [
    feature("A", {"type": "Polygon", "coordinates": [SQUARE, HOLE]}),
    feature("B", {"type": "MultiPolygon", "coordinates": [[BIG4], [], [SMALL]]}),
    feature("C", {"type": "Point", "coordinates": [1, 2]}),
    feature("D", {"type": "Polygon", "coordinates": []}),
    feature(None, None),
    feature("Nowhere", {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1]]]}),
]}


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("geo")
    (folder / "gebiete.geojson").write_text(json.dumps(COLLECTION))
    return boundary_files(spark, str(folder), root=str(folder))


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame([(n, f"K{i}", n.lower(), 100) for i, n in enumerate("ABCD")],
                                 REGIONS)


def _by_name(features):
    return {r["feature_id"]: r["name"] for r in features.collect()}


def test_scan(features):
    rows = {r["name"]: r for r in G.boundary_scan(features).collect()}
    assert rows["A"]["geometry_type"] == "Polygon" and rows["C"]["geometry_type"] == "Point"
    assert rows[None]["geometry_type"] is None
    assert {r["source_file"] for r in rows.values()} == {"gebiete.geojson"}


def test_rings(features):
    names = _by_name(features)
    got = sorted((names[r["feature_id"]] or "", r["ring_no"], r["n_vertices"])
                 for r in G.feature_rings(features).collect())
    assert got == [("A", 1, 5), ("B", 1, 4), ("B", 2, 5), ("Nowhere", 1, 3)]


def test_label_points(features, regions):
    names = _by_name(features)
    got = {names[r["feature_id"]]: (r["code"], r["label_x"], r["label_y"])
           for r in G.label_points(features, regions).collect()}
    assert got == {"A": ("K0", 1.6, 1.6), "B": ("K1", 5.4, 5.4)}


def test_extent(features):
    r = G.boundary_extent(features).first()
    assert (r["min_x"], r["max_x"], r["min_y"], r["max_y"], r["mid_lat"]) == (0, 20, 0, 20, 10)


def test_extent_of_nothing(features):
    r = G.boundary_extent(features.limit(0)).collect()
    assert len(r) == 1 and all(v is None for v in r[0])


def test_issues(features, regions):
    names = _by_name(features)
    got = sorted((names[r["feature_id"]] or "", r["issue"])
                 for r in G.boundary_issues(features, regions).collect())
    assert got == [("", "no_geometry"), ("", "no_name"), ("C", "no_ring"), ("D", "no_ring"),
                   ("Nowhere", "open_ring"), ("Nowhere", "unknown_name")]


def test_map_metric(spark, features, regions):
    metrics = spark.createDataFrame([("K0", "Alpha", 10.0), ("K1", None, 30.0), ("K2", "Gamma", None)],
                                    "code string, name_en string, beds_per_100k double")
    names = _by_name(features)
    got = {names[r["feature_id"]]: (r["code"], r["display_name"], r["metric"], r["scaled"])
           for r in G.feature_metric_join(features, regions, metrics, "beds_per_100k").collect()}
    assert got["A"] == ("K0", "Alpha", 10.0, 0.0)
    assert got["B"] == ("K1", "B", 30.0, 1.0)
    assert got["C"] == ("K2", "Gamma", None, None)
    assert got["Nowhere"] == (None, "Nowhere", None, None)
    assert len(got) == 6
