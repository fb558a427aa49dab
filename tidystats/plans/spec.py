"""Which slices and measure labels the hospital reports read.

Labels are matched exactly, including case and umlauts. A specification
names, for the national series, the bed-capacity table and the staff table,
the table code, the pinned total and the measure label of every output column.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportSpec:
    national_table: str
    national_region: str
    national_units: tuple[str, ...]
    national_measures: dict[str, str]
    capacity_table: str
    staffing_table: str
    total_pin: str
    capacity_measures: dict[str, str]
    staffing_measures: dict[str, str]
    report_year: int
    count_unit: str = "Anzahl"
    per_inhabitants: int = 100000

    @property
    def beds_measure(self) -> str:
        return self.capacity_measures["beds"]


# Labels of the hospital statistics archive (tables 47310-NN): national total
# region, units of the national series, the all-facilities pin and, per output
# column, the measure label it is read from.
ARCHIVE = ReportSpec(
    national_table="47310-01",
    national_region="Bundesgebiet",
    national_units=("Anzahl", "in Tagen", "in Prozent"),
    national_measures={
        "hospitals": "Einrichtungen insgesamt",
        "beds": "Betten aufgestellt insgesamt",
        "cases": "Behandlungsfälle Anzahl",
        "avg_length_of_stay_days": "Mittlere Verweildauer",
        "bed_occupancy_pct": "Mittlere Bettenauslastung",
    },
    capacity_table="47310-09",
    staffing_table="47310-12",
    total_pin="Alle Einrichtungen",
    capacity_measures={
        "beds": "Betten aufgestellt gesamt",
        "icu_beds": "Betten darunter Intensivpflege",
        "utilization_pct": "Bettennutzung insgesamt",
    },
    staffing_measures={
        "fte_total": "Vollzeitäquivalente gesamt",
        "fte_physicians": "Vollzeitäquivalente ärztlicher Dienst",
        "fte_nursing": "Vollzeitäquivalente Pflegedienst",
    },
    report_year=2023,
)

# Sheet-name prefix of the machine-readable data sheets of the archive.
ARCHIVE_SHEET_PREFIX = "csv-47310-"
