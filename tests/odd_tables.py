"""Small edge-case tables for tests. All data is synthetic, including the malformed CSV text.

The tables cover nulls, NaNs, duplicate rows and keys, ties, non-midnight timestamps, IDs that are
problematic in CSV files and directory names, and data skew in one site-day and one ensemble.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fluxweave import config, schemas
from tests.support import NAN, arrow_table

HOT = "HOT"
SITES = [
    HOT,
    "NA",
    "",
    " pad ",
    'a,"b"',
    "süd/x=1%",
    "two\r\nlines",
    "L" * 300,
    "c",
    "b-c",
]
MODELS = ["a", "a-b", "climatology", "modèle, " * 20]
ORIGIN = datetime(2024, 7, 1)

_HEADER = "site_id,datetime,variable,observation"
CSV_BODIES = [
    None,
    "",
    _HEADER,
    f"\n{_HEADER}\nA,2024-01-01,nee,1",
    "site_id,datetime,variable,value\nA,2024-01-01,nee,1\n\n",
    f"\ufeff{_HEADER}\r\nA,2024-01-01,nee,1\r\nA,2024-01-01T12:00:00Z,nee,NA\r\n"
    f"\r\n{_HEADER}\r\n",
    ' "observation" ,remark,variable,datetime,site_id,site_id\n'
    '-1.5e-3,"a, ""b""",nee,2024-02-29,"x, y",ignored\n'
    f' .5 ,"{"long, " * 20_000}", le , 2024-09-08T00:30:00Z , " kept " ,\n'
    '5.,"open,nee,2024-01-01,A,A\n'
    ",,nee,2024-01-01,A,\n",
    f"{_HEADER}\n"
    + "\n".join(
        [
            "A,2024-01-01,nee,+2",
            "A,2024-01-02,nee,NaN",
            "A,2024-01-03,nee",
            "A,2024-01-03,nee,1,",
            "   ",
            "NA,2024-01-03,nee,1",
            'A,2024-01-03,"",1',
            "A,2023-02-29,nee,1",
            "A,2024-1-3,nee,1",
            "A,2024-01-03T25:00:00Z,nee,1",
            "A,2024-01-03 10:00:00,nee,1",
            "A,2024-01-03,nee,Infinity",
            "A,2024-01-03,nee,nan",
            "A,2024-01-03,nee,1d",
            "A,2024-01-03,nee,٣",
            "A,2024-01-03,nee,\t1",
            "A,2024-01-03,nee,1\r",
        ]
    ),
]


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to Parquet, leaving those missing from ``tables`` empty."""
    for name, schema in {
        **schemas.TABLES,
        "weather_history": schemas.LOADED_WEATHER,
    }.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def rows() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    generator = _EdgeCaseGenerator(random.Random(7))
    return {
        "targets": generator.targets(),
        "target_files": [
            (file_id, "download.csv", body) for file_id, body in enumerate(CSV_BODIES)
        ],
        "target_revisions": generator.repeated(generator.revisions()),
        "weather_history": generator.repeated(generator.history()),
        "weather_issues": generator.repeated(generator.issues()),
        "model_forecasts": generator.repeated(generator.forecasts()),
        "forecast_reruns": generator.repeated(generator.reruns()),
        "baseline_forecasts": generator.repeated(generator.baselines()),
        "published_scores": generator.repeated(generator.scores()),
        "run_requests": generator.requests(),
    }


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng, self.pick = rng, rng.choice

    def repeated(self, records: list[tuple]) -> list[tuple]:
        records = records + self.rng.sample(records, len(records) // 10)
        return self.rng.sample(records, len(records))

    def value(self, low: int = -4, high: int = 4) -> float | None:
        return self.pick([None, NAN] + [self.rng.randint(4 * low, 4 * high) / 4] * 14)

    def time(self, day_offset: int) -> datetime:
        return ORIGIN + timedelta(
            days=day_offset, seconds=self.pick([0] * 8 + [43_200, 86_399.5])
        )

    def variable(self) -> str:
        return self.pick(["nee"] * 12 + ["le", "NEE"])

    def targets(self) -> list[tuple]:
        day_offsets = [-900, -547, -183, -182, *range(-30, 12), 69, 219, 220]
        site_days = [
            (site, day)
            for site in SITES[:-1]
            for day in day_offsets
            if self.rng.random() < 0.9
        ]
        site_days += [(HOT, -3)] * 200 + [("late", 5)]
        records = [
            (site, self.time(day), self.variable(), self.value())
            for site, day in site_days
        ]
        records += [("blank", ORIGIN, "nee", None)]
        return [(*row, 3 * i - 50) for i, row in enumerate(self.repeated(records))]

    def revisions(self) -> list[tuple]:
        return [
            (
                self.pick(SITES),
                self.time(self.pick(range(-2, 14))),
                self.variable(),
                self.value(),
            )
            + (i, ORIGIN + timedelta(days=self.pick([20, 21])))
            for i in range(150)
        ]

    def readings(self, site: str, day_offsets: list[int]) -> list[tuple]:
        value_ranges = {
            config.AIR_TEMPERATURE: (270, 345),
            config.SHORTWAVE: (-20, 400),
            "air_pressure" if site == "c" else config.RELATIVE_HUMIDITY: (0, 110),
        }
        return [
            (site, self.time(day), member, variable, self.value(*bounds))
            for day in day_offsets
            for member in ([0, 1, 2, 7] if site == HOT else [3, 10])
            for variable, bounds in value_ranges.items()
        ]

    def history(self) -> list[tuple]:
        day_offsets = [-548, -547, -183, -182, *range(-25, 10), 35, 69, 219, 220]
        records = [
            row
            for site in SITES[:2] + SITES[3:]
            for row in self.readings(site, day_offsets)
        ]
        records += [("unused", ORIGIN, 0, "air_pressure", 1.0)]
        return [
            (*row, row[1] + timedelta(days=self.pick([1, 1, 60]))) for row in records
        ]

    def issues(self) -> list[tuple]:
        return [
            (self.time(origin), *row)
            for origin in (-7, 0, 1)
            for site in SITES[: 9 + origin]
            for row in self.readings(
                site, [origin + lead for lead in self.leads(site, 37)]
            )
        ]

    def leads(self, site: str, end: int) -> list[int]:
        return list(range(-1, end)) if site == HOT else [-1, 0, 1, 3, 34, 35]

    def file(
        self, model: str, site: str, origin: int, labels: list[str], family="ensemble"
    ):
        return [
            (
                "flux_challenge",
                model,
                self.time(origin + lead),
                self.time(origin),
                "P1D",
                site,
            )
            + (family, label, self.variable(), self.value())
            for lead in self.leads(site, 8)
            for label in labels
        ]

    def forecasts(self) -> list[tuple]:
        labels = ["m1_b1", "m01_b1", "m1_b2", "m2_b2", "007", "m3_b1\n"]
        records = [
            row
            for model in MODELS
            for site in SITES
            for origin in self.rng.sample([-400, -7, -3, 0, 0, 69, 300], 3)
            for row in self.file(model, site, origin, labels[: self.pick([1, 4, 6])])
        ]
        hot_key = (
            "flux_challenge",
            "a",
            ORIGIN + timedelta(days=2),
            ORIGIN,
            "P1D",
            HOT,
            "ensemble",
        )
        skewed_records = [
            (*hot_key, f"m{n // 5}_b{n % 5}", "nee", self.value(-40, 40))
            for n in range(1300)
        ]
        return records + skewed_records

    def reruns(self) -> list[tuple]:
        models, sites = MODELS[:2], SITES[:4]
        return [
            (*row, run_id, ORIGIN + timedelta(days=run_id % 2))
            for run_id in range(25)
            for row in self.file(
                self.pick(models), self.pick(sites), run_id % 3, ["1", "2"]
            )
        ]

    def baselines(self) -> list[tuple]:
        baseline_specs = [
            ("climatology", ["mu", "sigma"], "normal"),
            ("persistenceRW", ["1", "2", "3"], "ensemble"),
            ("persistenceRW", ["mu", "sigma"], "lognormal"),
            ("odd/model=1", ["1"], "ensemble"),
        ]
        return [
            row
            for model, labels, family in baseline_specs
            for site in SITES
            for origin in (-7, 0)
            for row in self.file(model, site, origin, labels, family)
        ]

    def scores(self) -> list[tuple]:
        records = [
            (
                "flux_challenge",
                self.pick(["P1D"] * 9 + ["PT30M"]),
                self.variable(),
                model,
            )
            + (self.time(origin), site, self.time(origin + lead), self.value(0, 2))
            for model in ("climatology", "persistenceRW", "Climatology")
            for site in SITES
            for origin in (-189, -7, -3, 0, 189)
            for lead in self.leads(site, 8)
        ]
        key_prefix = ("flux_challenge", "P1D", "le")
        near_ties = {
            "x": 1.0,
            "y": 1.0 + 5e-10,
            "z": 1.0 + 12e-10,
            "huge": 1e12,
            "vast": 1e12,
        }
        return records + [
            (*key_prefix, m, ORIGIN, "tied", ORIGIN, crps)
            for m, crps in near_ties.items()
        ]

    def requests(self) -> list[tuple]:
        sites = [*SITES, None, "late", "blank", "unknown"]
        records = [
            (self.time(day), site)
            for site in sites
            for day in (-700, -400, -5, 2, 2, 3, 9)
        ]
        return [(request_id, *row) for request_id, row in enumerate(records)]
