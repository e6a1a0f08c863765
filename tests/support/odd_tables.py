"""Small fuel-economy tables full of awkward rows. All content is made up for the tests."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
HEADER = "mpg,cylinders,displacement,horsepower,weight,acceleration,model_year,origin,model_name"

# Synthetic CSV export lines that are deliberately unusual or malformed.
EDGE_CASE_LINES = {
    "blank": [None, "", "   "],
    "header": [HEADER],
    "complete": [
        '"20.5","4",100,-90,2500,15,2010,1,"a, ""b"""',
        "20,4,100,90,2500,15,2010,1,  padded  ",
        "20,4,100,90,2500,15,-999999999,1,??",
        '20,4,100,90,2500,15,2010,1,""""',
        '20,4,100,90,2500,15,2010,1,"' + 'é""改,' * 5000 + '"',
    ],
    "incomplete": [
        "?,4,100,90,2500,15,2010,1,a",
        '20,"?",100,"",2500,15,2010,1,a',
        "20,4,100,90,2500,15,2010,1,",
        '20,4,100,90,2500,15,2010,1,"?"',
        ",,,,,,,,",
    ],
    "malformed": [
        "\t",
        HEADER + " ",
        "20,4,100,90,2500,15,2010,1",
        "20,4,100,90,2500,15,2010,1,a,b",
        "20;4;100;90;2500;15;2010;1;a",
        "20,4.0,100,90,2500,15,2010,1,a",
        "20,4,1e2,90,2500,15,2010,1,a",
        "20.,4,100,90,2500,15,2010,1,a",
        " 20,4,100,90,2500,15,2010,1,a",
        "+20,4,100,NaN,2500,15,2010,1,a",
        "20,٤,100,90,2500,15,2010,1,a",
        "20,4,100,90,2500,15,1234567890,1,a",
        '20,4,100,90,2500,15,2010,1,"open',
        '20,4,100,90,2500,15,2010,1,17" wheels',
        '20,4,100,90,2500,15,2010,1,"a"b',
    ],
}


class _TableGenerator:
    """Generates one set of random test tables from a seed."""

    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)

    def spoil(self, values, *edge_values, kind=None) -> pa.Array:
        """Inject each edge-case value at two random positions."""
        values = np.asarray(values).tolist()
        for index, value in zip(self.random.permutation(len(values)), edge_values * 2):
            values[index] = value
        return pa.array(values, kind)

    def times(self, size: int, *edge_values) -> pa.Array:
        hours = self.random.integers(0, 24 * 24, size) // 12 * 12
        return self.spoil(
            np.datetime64("2025-01-06", "us") + hours.astype("m8[h]"), *edge_values
        )

    def redelivered(self, columns: dict, hot_key_copies: int = 40) -> pa.Table:
        """Duplicate every ninth row, repeat the first row to create a hot key, and shuffle."""
        table = pa.table(columns)
        indices = np.r_[
            np.arange(len(table)), np.arange(0, len(table), 9), [0] * hot_key_copies
        ]
        return table.take(self.random.permutation(indices))

    def measurements(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        power = np.round(23 + 92 * self.random.beta(1.2, 1.8, size)) * 2
        return power, np.round(8 + 1700 / power + self.random.normal(0, 2, size), 1)

    def makers(self, size: int) -> np.ndarray:
        shares = {"Alder": 0.6, "Birch": 0.3, "Ćedar": 0.08, "alder ": 0.02}
        return self.random.choice(list(shares), size, p=list(shares.values()))

    def cars(self, size: int = 420) -> pa.Table:
        power, mpg = self.measurements(size)
        makers = self.makers(size).astype(object)
        power[:17] = (
            [110] * 3
            + [70, 70, 90]
            + [60, 80, 150, 200]
            + [50, 52, 54, 56, 58, 60, 228]
        )
        makers[:17] = ["One"] * 3 + ["Two"] * 3 + ["Four"] * 4 + ["Gap"] * 7
        makers[17:60], mpg[60:63] = None, [95.0, 3.0, 70.0]
        weight = np.round(1400 + 14 * power + self.random.normal(0, 250, size), 2)
        integers, int32 = self.random.integers, pa.int32()
        names = self.random.choice(["plain", 'a, "b"', "改型", "?", ""], size)
        return pa.table(
            {
                "car_id": self.random.permutation(size) * 3 - 50,
                "mpg": self.spoil(mpg, None, NAN, INF),
                "cylinders": self.spoil(
                    (power // 40 + 2).astype(int), None, kind=int32
                ),
                "displacement": self.spoil(
                    power + integers(0, 90, size), None, NAN, 0.0
                ),
                "horsepower": self.spoil(power, None, NAN, -INF),
                "weight": self.spoil(weight, None, NAN),
                "acceleration": self.spoil(
                    self.random.choice([9.0, 12.5, 15.0], size), None
                ),
                "model_year": self.spoil(integers(2005, 2021, size), None, kind=int32),
                "origin": self.spoil(integers(1, 4, size), *[None] * 20, kind=int32),
                "model_name": self.spoil(names, None),
                "maker": pa.array(makers),
                "tested_at": self.times(size, None),
            }
        )

    def car_csv_lines(self) -> pa.Table:
        lines = [
            f"{y},4,99,{x:.0f},2500,15.5,2010,1,car"
            for x, y in zip(*self.measurements(150))
        ]
        lines += lines[:5] + [
            line for group in EDGE_CASE_LINES.values() for line in group
        ]
        files = self.random.choice(
            ["a.csv", "A.csv", "b 100%+.csv"], len(lines)
        ).tolist()
        return pa.table(
            {
                "line_id": np.arange(len(lines) + 1) * 2,
                "file_name": [*files, "empty.csv"],
                "raw_line": [*lines, HEADER],
            }
        )

    def car_revisions(self, cars: pa.Table, size: int = 90) -> pa.Table:
        power, mpg = self.measurements(size)
        car_ids = cars["car_id"].to_numpy()
        # The first three revisions withdraw every car of one maker.
        revised_ids = np.r_[
            car_ids[:3], self.random.choice([*car_ids[40:75], 5000, 5001], size - 3)
        ]
        return self.redelivered(
            {
                "revision_id": self.random.permutation(size),
                "car_id": revised_ids,
                "withdrawn": (np.arange(size) < 3) | (self.random.random(size) < 0.2),
                "maker": self.spoil(self.makers(size), None, "New", "New"),
                "horsepower": self.spoil(power, None, NAN),
                "mpg": self.spoil(mpg, None, INF),
                "revised_at": self.times(3).take(self.random.integers(0, 3, size)),
            }
        )

    def score_requests(self, size: int = 200) -> pa.Table:
        power = np.round(self.random.uniform(-70, 350, size), 3)
        return self.redelivered(
            {
                "request_id": np.arange(size),
                "maker": self.spoil(self.makers(size), None, "Unknown", "Gap"),
                "horsepower": self.spoil(
                    power, None, NAN, INF, 0.0, -0.0, 110.0, 1500.0
                ),
                "requested_at": self.times(size),
            }
        )

    def mpg_estimates(self, cars: pa.Table, size: int = 400) -> pa.Table:
        ids = cars["car_id"].to_numpy()
        skewed_ids = np.where(
            np.arange(size) < size // 3, ids[100], self.random.choice(ids, size)
        )
        estimators = self.random.choice(["dealer", "Dealer", "catalog", "silent"], size)
        claimed_mpg = np.where(estimators == "silent", NAN, self.measurements(size)[1])
        return self.redelivered(
            {
                "estimate_id": np.arange(size),
                "car_id": self.spoil(skewed_ids, None, 7777),
                "estimator": self.spoil(estimators, None, ""),
                "claimed_mpg": self.spoil(claimed_mpg, None, INF, -INF, -400.0, 900.0),
                "estimated_at": self.times(size),
            }
        )

    def trial_scores(self, size: int = 500) -> pa.Table:
        labels = ["quadratic", "regression_spline", "smoothing_spline", "local"]
        edge_case_labels = (
            None,
            "",
            " local",
            "LOCAL",
            'a,"b"',
            "two\nlines",
            "\\N",
            "ñ\\",
        )
        errors = np.round(self.random.lognormal(2.5, 0.4, size))
        return self.redelivered(
            {
                "study_id": self.random.geometric(0.35, size),
                "rep": self.random.integers(0, 14, size).astype("int32"),
                "model": self.spoil(
                    self.random.choice(labels, size), *edge_case_labels
                ),
                "mse": self.spoil(
                    errors, *[None, NAN] * 6, INF, -INF, 0.1 + 0.2, 400.0
                ),
                "logged_at": self.times(size),
            }
        )

    def curve_samples(self) -> pa.Table:
        times = {unit: self.random.uniform(0, 60, 25) for unit in range(1, 12)}
        times |= {
            0: np.r_[self.random.uniform(0, 20, 900), 26.5, 33.3, 60],
            12: [30.0],
            13: [10.0, 10.0, 10.0],
            14: [5.0, 18.5],
            15: [-20.0, 100.0, 100.5],
            16: np.arange(0, 12.0),
        }
        unit = np.concatenate(
            [[unit_id] * len(values) for unit_id, values in times.items()]
        )
        t = np.round(np.concatenate(list(times.values())), 3)
        reading = np.round(
            30 + unit + 8 * np.sin(t / 5) + self.random.normal(0, 2, len(t)), 2
        )
        return self.redelivered(
            {
                "sample_id": np.arange(len(t)),
                "unit_id": unit,
                "t": self.spoil(t, None, NAN),
                "reading": self.spoil(
                    np.where(unit == 16, 20.1, reading), None, NAN, INF, 160.0
                ),
                "sampled_at": self.times(len(t)),
                "received_at": self.times(len(t)),
            }
        )


def _make_spline_specs() -> pa.Table:
    specs = [
        (1, []),
        (2, None),
        (0, [70.0, 110.0, 150.0]),
        (3, [150.0, 90.0, 150.0, None, NAN, INF, -5.0, 900.0]),
        (3, [90.0, 150.0]),
        (1, [100.2, 100.4, 100.6]),
        (None, [150.0]),
        (33, [150.0]),
        (-1, None),
    ]
    degrees, knots = zip(*specs)
    return pa.table(
        {
            "spec_id": np.arange(len(specs)),
            "spec_name": pa.nulls(len(specs), pa.string()),
            "degree": pa.array(degrees, pa.int32()),
            "knots": list(knots),
        }
    )


def build(seed: int = 7) -> dict[str, pa.Table]:
    generator = _TableGenerator(seed)
    cars = generator.cars()
    cohorts = ["city", "City", "highway", None] * 3 + ["far", "idle"]
    return {
        "cars": cars,
        "car_csv_lines": generator.car_csv_lines(),
        "car_revisions": generator.car_revisions(cars),
        "score_requests": generator.score_requests(),
        "mpg_estimates": generator.mpg_estimates(cars),
        "trial_scores": generator.trial_scores(),
        "curve_units": pa.table({"unit_id": [*range(12), 15, 99], "cohort": cohorts}),
        "curve_samples": generator.curve_samples(),
        "spline_specs": _make_spline_specs(),
    }


def write(output_dir: Path, **overrides: pa.Table) -> str:
    """Write all tables as Parquet, applying any ``overrides``, and return the directory path."""
    for name, table in (build() | overrides).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
