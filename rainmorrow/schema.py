"""Column names, types and vocabularies for weather reports and their derived features."""

from collections.abc import Mapping

# Reading columns in table order, each mapped to its CSV headers: (plain, with units).
READING_HEADERS = {
    "min_temp": ("MinTemp", "MinTemp (°C)"),
    "max_temp": ("MaxTemp", "MaxTemp (°C)"),
    "rainfall": ("Rainfall", "RainfallToday (mm)"),
    "evaporation": ("Evaporation", "Evaporation (mm)"),
    "sunshine": ("Sunshine", "Sunshine (h)"),
    "wind_gust_dir": ("WindGustDir", "WindGustDir"),
    "wind_gust_speed": ("WindGustSpeed", "WindGustSpeed (km/h)"),
    "wind_dir_9am": ("WindDir9am", "WindDir9am"),
    "wind_dir_3pm": ("WindDir3pm", "WindDir3pm"),
    "wind_speed_9am": ("WindSpeed9am", "WindSpeed9am (km/h)"),
    "wind_speed_3pm": ("WindSpeed3pm", "WindSpeed3pm (km/h)"),
    "humidity_9am": ("Humidity9am", "Humidity9am (%)"),
    "humidity_3pm": ("Humidity3pm", "Humidity3pm (%)"),
    "pressure_9am": ("Pressure9am", "Pressure9am (hPa)"),
    "pressure_3pm": ("Pressure3pm", "Pressure3pm (hPa)"),
    "cloud_9am": ("Cloud9am", "Cloud9am (oktas)"),
    "cloud_3pm": ("Cloud3pm", "Cloud3pm (oktas)"),
    "temp_9am": ("Temp9am", "Temp9am (°C)"),
    "temp_3pm": ("Temp3pm", "Temp3pm (°C)"),
    "rain_today": ("RainToday", "RainToday"),
}

# CSV headers of the columns that are not readings.
OTHER_HEADERS = {
    "obs_id": "obs_id",
    "obs_date": "Date",
    "station": "Location",
    "month_no": "Month",
    "rain_tomorrow": "RainTomorrow",
}

# Output CSV headers of the three forecast columns.
FORECAST_HEADERS = {
    "pred_rainfall_mm": "pred_RainfallTomorrow_mm",
    "pred_rain_prob": "pred_RainTomorrow_prob",
    "pred_rain": "pred_RainTomorrow",
}

# CSV values that are treated as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Compass points, clockwise from north.
COMPASS_POINTS = tuple("N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split())
COMPASS_DEGREES = {point: 22.5 * index for index, point in enumerate(COMPASS_POINTS)}

YES, NO = "Yes", "No"

# A day counts as rainy when its rainfall exceeds this threshold, in millimetres.
RAINY_DAY_MM = 1.0

DEFAULT_SEED = 42

READINGS = tuple(READING_HEADERS)
WIND_DIRECTIONS = ("wind_gust_dir", "wind_dir_9am", "wind_dir_3pm")
TEXT_READINGS = (*WIND_DIRECTIONS, "rain_today")
NUMERIC_READINGS = tuple(name for name in READINGS if name not in TEXT_READINGS)
FORECASTS = tuple(FORECAST_HEADERS)

# The 25 features in their standard order. A saved model may use another order.
FEATURES = (
    *NUMERIC_READINGS,
    "rain_today",
    *(
        f"{angle}_{suffix}"
        for angle in (*WIND_DIRECTIONS, "month")
        for suffix in ("sin", "cos")
    ),
)

READING_TYPES = {
    name: "string" if name in TEXT_READINGS else "double" for name in READINGS
}

FORECAST_TYPES = {
    "pred_rainfall_mm": "double",
    "pred_rain_prob": "double",
    "pred_rain": "string",
}

OBSERVATION_TYPES = {
    "obs_id": "bigint",
    "received_at": "timestamp",
    "obs_date": "date",
    "station": "string",
    **READING_TYPES,
    "rain_tomorrow": "string",
}

REQUEST_TYPES = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "obs_date": "date",
    "station": "string",
    **READING_TYPES,
}

UPLOAD_TYPES = {
    "file_id": "bigint",
    "received_at": "timestamp",
    "file_name": "string",
    "csv_text": "string",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
