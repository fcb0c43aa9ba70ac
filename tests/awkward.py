"""Generate small tables covering the edge cases their schemas allow. All values are synthetic."""

import datetime
import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from rainmorrow.model.fitting import initial_classifier, initial_regressor
from rainmorrow.schema import (
    COMPASS_POINTS,
    FEATURES,
    READING_HEADERS,
    READINGS,
    TEXT_READINGS,
)

SKEWED_STATION = "Hub"
LISTED_STATIONS = [SKEWED_STATION, "Café", "Dry, Upper", "Blind", "x" * 300, "Steady"]
UNLISTED_STATIONS = [
    "Cafe\u0301",
    "hub",
    "Hub ",
    'The "Gap"',
    "NA",
    "",
    "\U0001f327",
    "～",
    None,
]

_FIRST_DAY = datetime.date(2021, 10, 1)
_READING_FIELDS = [
    (name, "string" if name in TEXT_READINGS else "double") for name in READINGS
]
_REPORT_FIELDS = [
    ("received_at", pa.timestamp("us", "UTC")),
    ("obs_date", "date32"),
    ("station", "string"),
    *_READING_FIELDS,
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)

    def write_table(
        name: str, rows: list[dict], fields: list[tuple] | None = None
    ) -> None:
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows, pa.schema(fields) if fields else None)
        pq.write_table(table, output_dir / f"{name}.parquet")

    observation_fields = [
        ("obs_id", "int64"),
        *_REPORT_FIELDS,
        ("rain_tomorrow", "string"),
    ]
    request_fields = [("request_id", "int64"), *_REPORT_FIELDS, ("note", "string")]
    write_table("observations", _random_observations(rng), observation_fields)
    write_table("score_requests", _random_requests(rng), request_fields)
    write_table("uploads", _random_uploads(rng))
    write_table(
        "study_stations",
        [{"station": name} for name in [*LISTED_STATIONS, SKEWED_STATION, "Silent"]],
    )

    version_field = ("model_version", "string")
    month_field = ("month_no", "int32")
    model_tables = {
        name: [] for name in ("station_fills", "fallback_fills", "scaler", "layers")
    }
    for seed, name in enumerate(("v1", "v2", "v10")):
        for table, rows in _model(rng, seed).items():
            model_tables[table] += [{"model_version": name, **row} for row in rows]
    station_fill_fields = [
        version_field,
        ("station", "string"),
        month_field,
        *_READING_FIELDS,
    ]
    write_table("station_fills", model_tables["station_fills"], station_fill_fields)
    write_table(
        "fallback_fills",
        model_tables["fallback_fills"],
        [version_field, month_field, *_READING_FIELDS],
    )
    write_table("model_scaler", model_tables["scaler"])
    write_table("model_layers", model_tables["layers"])
    thresholds = {"v1": 0.4, "v2": 0.52, "v10": 0.6}
    write_table(
        "model_config",
        [{"model_version": v, "threshold": t} for v, t in thresholds.items()],
    )


def _random_reading(
    rng: random.Random, name: str, missing: float, odd: float
) -> float | str | None:
    if rng.random() < missing:
        return None if name in TEXT_READINGS or rng.random() < 0.7 else math.nan
    if name not in TEXT_READINGS:
        return rng.choice(
            [0.0, 0.0, -0.0, 1.0, round(rng.gauss(4, 4), 1), rng.random()]
        )
    if rng.random() < odd:
        return rng.choice(["", "CALM", "nw", " W", "yes", "No ", "null"])
    return rng.choice(["Yes", "No"] if name == "rain_today" else COMPASS_POINTS)


def _random_readings(rng: random.Random, missing: float, odd: float = 0.02) -> dict:
    return {name: _random_reading(rng, name, missing, odd) for name in READINGS}


def _random_report(rng: random.Random) -> dict:
    station = (
        SKEWED_STATION
        if rng.random() < 0.3
        else rng.choice(3 * LISTED_STATIONS + UNLISTED_STATIONS)
    )
    is_hot_key = station == SKEWED_STATION and rng.random() < 0.5
    if is_hot_key:
        day_offset = rng.choice([70, 71])
    else:
        day_offset = rng.randrange(20) * 25 + rng.randrange(4)
    obs_date = _FIRST_DAY + datetime.timedelta(day_offset)
    midnight = datetime.datetime.combine(
        obs_date, datetime.time(), datetime.timezone.utc
    )
    delay = datetime.timedelta(hours=rng.choice([0, 23.99, 30, 30, 71.99, 72, 2000]))
    report = {
        "received_at": midnight + delay,
        "obs_date": None if rng.random() < 0.03 else obs_date,
        "station": station,
        **_random_readings(rng, missing=rng.choice([0.05, 0.1, 0.1, 0.65])),
    }
    if station == "Blind" or obs_date.month == 2:
        report.update(sunshine=None, wind_dir_9am=None)
    if station == "Steady":
        report.update(rainfall=0.1)
    return report


def _random_observations(rng: random.Random) -> list[dict]:
    labels = ["No"] * 14 + ["Yes"] * 6 + [None, "yes"]
    reports = [
        {**_random_report(rng), "rain_tomorrow": rng.choice(labels)} for _ in range(900)
    ]
    reports += rng.sample(reports, 40)
    duplicate_report = {
        **reports[0],
        **_random_readings(rng, 0, 0),
        "station": SKEWED_STATION,
    }
    reports += [
        {**duplicate_report, "obs_date": _FIRST_DAY, "rain_tomorrow": "Yes"}
    ] * 30
    for report in reports:
        if report["station"] == "Dry, Upper":
            report["rain_tomorrow"] = "No"
    ids = rng.sample(range(-(2**60), 2**60), len(reports))
    return [
        {"obs_id": obs_id, **report}
        for obs_id, report in zip(ids, reports, strict=True)
    ]


def _random_requests(rng: random.Random) -> list[dict]:
    notes = [None, None, "", 'a "quote", a \\ and\na break', " spaced "]
    requests = [
        {
            "request_id": i * 1000 - 5000,
            **_random_report(rng),
            "note": rng.choice(notes),
        }
        for i in range(300)
    ]
    return requests + rng.sample(requests, 20) + [requests[0]] * 150


def _random_uploads(rng: random.Random) -> list[dict]:
    texts = [_random_csv_text(rng) for _ in range(80)] + [
        None,
        "",
        "\ufeff\r\n\n",
        '"never closed',
    ]
    received_at = datetime.datetime(2023, 1, 1, tzinfo=datetime.timezone.utc)
    return [
        {
            "file_id": file_id,
            "received_at": received_at,
            "file_name": "day.csv",
            "csv_text": text,
        }
        for file_id, text in enumerate([*texts, texts[0]])
    ]


def _random_csv_text(rng: random.Random) -> str:
    """Generate CSV content with randomly injected header, row and value errors."""
    columns = [(name, rng.choice(headers)) for name, headers in READING_HEADERS.items()]
    optional_header_rates = {
        "Date": 0.85,
        "Location": 0.8,
        "Month": 0.3,
        "Remarks": 0.4,
        "date": 0.1,
    }
    columns += [
        (header, header)
        for header, rate in optional_header_rates.items()
        if rng.random() < rate
    ]
    if rng.random() < 0.2:
        columns.append(("Remarks", "MinTemp"))
    if rng.random() < 0.5:
        rng.shuffle(columns)
    if rng.random() < 0.1:
        columns.pop(0)
    invalid_rate = rng.choice([0, 0, 0.03])
    records = [[header for _, header in columns]]
    for _ in range(rng.randrange(6)):
        cells = [_random_cell(rng, name, invalid_rate) for name, _ in columns]
        records.append(rng.choice([cells] * 20 + [cells[:-3], cells[:1], [*cells, ""]]))
    quote_rate = rng.choice([0, 0, 0.5])
    lines = [
        ",".join(_quote(cell, rng.random() < quote_rate) for cell in row)
        for row in records
    ]
    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    suffix = rng.choice([line_ending] * 10 + ["", f'{line_ending}"12{line_ending}3'])
    return rng.choice(["", "\ufeff", "\n"]) + line_ending.join(lines) + suffix


def _random_cell(rng: random.Random, name: str, invalid_rate: float) -> str:
    if rng.random() < invalid_rate:
        invalid_values = [
            "trace",
            "1d",
            "Infinity",
            " NA",
            "2023-02-30",
            "2023-1-5",
            "1,5",
            " ",
        ]
        return rng.choice(invalid_values)
    if rng.random() < 0.1:
        return rng.choice(["", "NA", "#N/A N/A", "null", "-1.#IND"])
    values_by_column = {
        "Date": ["2023-02-28", "2020-02-29", "2022-07-01"],
        "Location": [SKEWED_STATION, "Dry, Upper", "Elsewhere", " Hub"],
        "Month": ["1", "2", "12", "07", "13"],
        "Remarks": ['5" gauge', "two\nlines", "a\r\n\r\nb", '"', "lone\rreturn"],
    }
    if name in values_by_column:
        return rng.choice(values_by_column[name])
    if name in TEXT_READINGS:
        return _random_reading(rng, name, missing=0, odd=0.03)
    return rng.choice(["3", "-0.5", " 2.25 ", "+1e1", ".5", "7.", "1.5E-1"])


def _quote(cell: str, force: bool) -> str:
    if force or cell.startswith('"') or any(char in cell for char in ",\n"):
        return '"' + cell.replace('"', '""') + '"'
    return cell


def _model(rng: random.Random, seed: int) -> dict[str, list[dict]]:
    fallback_fills = [
        {
            "month_no": month_no,
            **_random_readings(rng, missing=0.2 if month_no else 0, odd=0),
        }
        for month_no in range(13)
        if month_no != 5
    ]
    fallback_fills[0]["sunshine"] = None
    scaler = [
        {
            "feature_no": feature_no,
            "feature": feature,
            "feature_mean": rng.uniform(-1, 1),
            "feature_scale": rng.uniform(0.5, 3),
        }
        for feature_no, feature in enumerate(rng.sample(FEATURES, len(FEATURES)), 1)
    ]
    layers = []
    for name, init_network in (
        ("regressor", initial_regressor),
        ("classifier", initial_classifier),
    ):
        network = init_network(seed)
        noise = np.random.default_rng(seed).normal(
            0.01, 0.05, len(network.parameters())
        )
        perturbed_network = network.viewing(network.parameters() + noise)
        layers += [{"network": name, **layer} for layer in perturbed_network.records()]
    station_fills = [
        {
            "station": station,
            "month_no": month_no,
            **_random_readings(rng, missing=0.3, odd=0.05),
        }
        for station in [*LISTED_STATIONS[:4], "hub"]
        for month_no in rng.sample(range(1, 13), 9)
    ]
    return {
        "station_fills": station_fills,
        "fallback_fills": fallback_fills,
        "scaler": scaler,
        "layers": layers,
    }
