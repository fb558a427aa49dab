"""Header alignment, fact rows, quarantine and inventory on small hand-built sheets."""

import pytest

from tidystats.operators import ingest as I
from tidystats.schemas import SHEET_ROWS

P = "csv-47310-"


def c(text=None, num=None):
    return {"text": text, "num": num}


def header(*names):
    return [c(n) for n in names]


ROWS = [
    # a plain sheet
    ("wb1", "csv-47310-09", 1, header("Statistik_Code", "Statistik_Name", "Gebiet", "Merkmal_1",
                                      "Merkmal_2", "Wertmerkmal", "Jahr", "Masseinheit", "Wert")),
    ("wb1", "csv-47310-09", 2, [c("47310", 47310.0), c("Betten"), c("Kreis A"), c("Alle Einrichtungen"),
                                c(None), c("Betten aufgestellt gesamt"), c("2023", 2023.0), c("Anzahl"),
                                c("1.234,5")]),
    ("wb1", "csv-47310-09", 3, [c("47310"), c("Betten"), c("  "), c("x")]),
    ("wb1", "csv-47310-09", 4, [c("47310"), c("Betten"), c(" Kreis B\t"), c(""), c("m"),
                                c("Betten aufgestellt gesamt"), c("2022/23"), c("")]),
    # reordered, padded header, Merkmal_3 first, no unit column, Wert twice (last counts)
    ("wb1", "csv-47310-12", 1, header("Wert", " Gebiet ", "Merkmal_3", "Merkmal_1", "Merkmal_2",
                                      "Jahr", "Wertmerkmal", "Wert")),
    ("wb1", "csv-47310-12", 2, [c("old"), c("Kreis A"), c("d3"), c("d1"), c("d2"), c(" 2024 "),
                                c("Personal"), c(None, 7.5)]),
    # lower-case gebiet: not usable
    ("wb1", "csv-47310-13", 1, header("gebiet", "Wert")),
    ("wb1", "csv-47310-13", 2, [c("Kreis A"), c("1")]),
    # not a data sheet
    ("wb1", "Inhalt", 1, header("Gebiet", "Wert")),
    ("wb1", "CSV-47310-05", 2, [c("Kreis A"), c("1")]),
    # a data sheet without a header row
    ("wb2", "csv-47310-01", 2, [c("x"), c("y")]),
    # an empty header row
    ("wb2", "csv-47310-02", 1, []),
]


@pytest.fixture(scope="module")
def rows(spark):
    doubled = ROWS + [ROWS[1]]  # one row delivered twice
    return spark.createDataFrame(doubled, SHEET_ROWS)


def test_header_align(rows):
    got = {(r["sheet"]): r.asDict() for r in I.header_align(rows, P).collect()}
    assert set(got) == {"csv-47310-09", "csv-47310-12"}
    a = got["csv-47310-09"]
    assert (a["table_code"], a["region_pos"], a["value_pos"], a["dim1_pos"], a["dim2_pos"],
            a["unit_pos"], a["statistic_pos"]) == ("47310-09", 3, 9, 4, 5, 8, 2)
    b = got["csv-47310-12"]
    assert (b["value_pos"], b["region_pos"], b["dim1_pos"], b["dim2_pos"], b["unit_pos"],
            b["statistic_pos"], b["measure_pos"]) == (8, 2, 3, 4, None, None, 7)


def test_tidy_rows(rows):
    got = sorted(I.tidy_observations(rows, P).collect(), key=lambda r: (r["table_code"], r["row_no"]))
    assert len(got) == 4  # the repeated row stays repeated, the blank region is dropped
    first = got[0].asDict()
    assert first["region"] == "Kreis A" and first["value"] == 1234.5 and first["year"] == 2023
    assert first["dimension_1"] == "Alle Einrichtungen" and first["dimension_2"] is None
    assert first["unit"] == "Anzahl" and first["statistic"] == "Betten"
    second = got[2].asDict()
    assert second["region"] == "Kreis B" and second["year"] is None and second["unit"] == ""
    assert second["value"] is None and second["value_flag"] == "missing"
    assert second["dimension_1"] is None and second["dimension_2"] == "m"
    staff = got[3].asDict()
    assert staff["table_code"] == "47310-12" and staff["value"] == 7.5 and staff["unit"] is None
    assert staff["dimension_1"] == "d3" and staff["dimension_2"] == "d1" and staff["year"] == 2024
    assert staff["statistic"] == "" and staff["measure"] == "Personal"


def test_quarantine_reasons(rows):
    got = {(r["sheet"], r["row_no"]): r["reason"] for r in I.ingest_quarantine(rows, P).collect()}
    assert got == {
        ("csv-47310-09", 1): "header", ("csv-47310-09", 3): "blank_region",
        ("csv-47310-12", 1): "header",
        ("csv-47310-13", 1): "header", ("csv-47310-13", 2): "missing_columns",
        ("Inhalt", 1): "not_selected", ("CSV-47310-05", 2): "not_selected",
        ("csv-47310-01", 2): "missing_columns", ("csv-47310-02", 1): "header",
    }


def test_inventory(rows):
    got = {r["sheet"]: (r["selected"], r["table_code"], r["usable"], r["data_rows"])
           for r in I.sheet_inventory(rows, P).collect()}
    assert got["csv-47310-09"] == (True, "47310-09", True, 3)
    assert got["csv-47310-13"] == (True, "47310-13", False, 1)
    assert got["CSV-47310-05"] == (False, None, False, 1)
    assert got["csv-47310-01"] == (True, "47310-01", False, 1)
    assert got["csv-47310-02"] == (True, "47310-02", False, 0)


def test_repeated_rows(rows):
    got = [tuple(r) for r in I.repeated_sheet_rows(rows).collect()]
    assert got == [("wb1", "csv-47310-09", 1, 1)]


def test_header_variants(rows):
    got = {tuple(r["header"]): (r["n_sheets"], r["usable"]) for r in
           I.sheet_header_variants(rows, P).collect()}
    assert got[("gebiet", "Wert")] == (1, False)
    assert got[()] == (1, False)
    assert got[("Wert", "Gebiet", "Merkmal_3", "Merkmal_1", "Merkmal_2", "Jahr", "Wertmerkmal",
                "Wert")] == (1, True)
