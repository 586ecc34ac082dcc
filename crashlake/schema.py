"""Column names and fixed values of the accident data model.

The raw report table carries 43 columns. Cleaning turns it into a fact table of 25 columns and
a location table of 8 columns, one row per coordinate key. Every name used by more than one job
lives here so that the jobs agree on them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw report columns, in stored order.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("report_id", T.StringType()),
    ("source", T.StringType()),
    ("tmc", T.DoubleType()),
    ("severity", T.DoubleType()),
    ("start_time", T.StringType()),
    ("end_time", T.StringType()),
    ("start_lat", T.DoubleType()),
    ("start_lng", T.DoubleType()),
    ("end_lat", T.DoubleType()),
    ("end_lng", T.DoubleType()),
    ("distance_mi", T.DoubleType()),
    ("description", T.StringType()),
    ("number", T.DoubleType()),
    ("street", T.StringType()),
    ("side", T.StringType()),
    ("city", T.StringType()),
    ("county", T.StringType()),
    ("state", T.StringType()),
    ("zipcode", T.StringType()),
    ("country", T.StringType()),
    ("timezone", T.StringType()),
    ("airport_code", T.StringType()),
    ("temperature_f", T.DoubleType()),
    ("wind_chill_f", T.DoubleType()),
    ("humidity_pct", T.DoubleType()),
    ("pressure_in", T.DoubleType()),
    ("visibility_mi", T.DoubleType()),
    ("wind_direction", T.StringType()),
    ("wind_speed_mph", T.DoubleType()),
    ("precipitation_in", T.DoubleType()),
    ("weather_condition", T.StringType()),
    ("amenity", T.BooleanType()),
    ("bump", T.BooleanType()),
    ("crossing", T.BooleanType()),
    ("junction", T.BooleanType()),
    ("railway", T.BooleanType()),
    ("roundabout", T.BooleanType()),
    ("station", T.BooleanType()),
    ("stop", T.BooleanType()),
    ("traffic_signal", T.BooleanType()),
    ("sunrise_sunset", T.StringType()),
    ("civil_twilight", T.StringType()),
]
RAW_NAMES = [name for name, _ in RAW_COLUMNS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

# Header names of delivered CSV files, in file order; the i-th maps to RAW_NAMES[i].
CSV_HEADER = [
    "ID", "Source", "TMC", "Severity", "Start_Time", "End_Time", "Start_Lat", "Start_Lng",
    "End_Lat", "End_Lng", "Distance(mi)", "Description", "Number", "Street", "Side", "City",
    "County", "State", "Zipcode", "Country", "Timezone", "Airport_Code", "Temperature(F)",
    "Wind_Chill(F)", "Humidity(%)", "Pressure(in)", "Visibility(mi)", "Wind_Direction",
    "Wind_Speed(mph)", "Precipitation(in)", "Weather_Condition", "Amenity", "Bump", "Crossing",
    "Junction", "Railway", "Roundabout", "Station", "Stop", "Traffic_Signal", "Sunrise_Sunset",
    "Civil_Twilight",
]

# Text tokens that a delivered CSV file uses for a missing value.
CSV_NULL_TOKENS = ["N/A", "NA", "NaN"]

# The seven road-feature flags that modelling uses.
FLAG_COLUMNS = ["amenity", "crossing", "junction", "railway", "station", "stop", "traffic_signal"]

# Raw columns that must be present for a report to become a fact (precipitation is filled).
REQUIRED_COLUMNS = [
    "severity", "start_time", "end_time", "start_lat", "start_lng", "distance_mi", "street",
    "side", "city", "county", "state", "zipcode", "timezone", "temperature_f", "humidity_pct",
    "pressure_in", "visibility_mi", "wind_direction", "wind_speed_mph", "weather_condition",
    "civil_twilight", *FLAG_COLUMNS,
]

# Fact table: (output name, raw source column); order is the stored order, key first.
FACT_SOURCES = [
    ("accident_id", "report_id"),
    ("severity", "severity"),
    ("start_time", "start_time"),
    ("end_time", "end_time"),
    ("start_lat", "start_lat"),
    ("start_lng", "start_lng"),
    ("coordinates", None),
    ("distance", "distance_mi"),
    ("side", "side"),
    ("temperature", "temperature_f"),
    ("humidity", "humidity_pct"),
    ("pressure", "pressure_in"),
    ("visibility", "visibility_mi"),
    ("wind_direction", "wind_direction"),
    ("wind_speed", "wind_speed_mph"),
    ("precipitation", "precipitation_in"),
    ("weather_condition", "weather_condition"),
    *[(f, f) for f in FLAG_COLUMNS],
    ("civil_twilight", "civil_twilight"),
]
FACT_COLUMNS = [name for name, _ in FACT_SOURCES]

# Raw columns that facts and locations are made of; the only ones that cleaning carries and writes.
KEPT_COLUMNS = list(dict.fromkeys([*(source for _, source in FACT_SOURCES if source), *REQUIRED_COLUMNS]))

# Location table, key first.
LOCATION_COLUMNS = [
    "coordinates", "street", "city", "county", "state", "zipcode", "timezone", "highway",
]

# Street keywords that mark a road as a highway. They are matched as plain substrings,
# ignoring case, so "US" also matches "Houston" and "-" matches any hyphenated name.
HIGHWAY_KEYWORDS = [
    "highway", "Tollway", "expy", "fwy", "hwy", "Interstate", "Tpke", "Pkwy", "Parkway", "-",
    "US", "Route", "FM", "Byp", "Trwy", "Beltway", "Skyway", "Skwy",
]

# The 21 numeric model features, in model-table order.
NUMERIC_FEATURES = [
    "start_lat", "start_lng", "distance", "temperature", "humidity", "pressure", "visibility",
    "wind_speed", "precipitation", *FLAG_COLUMNS, "civil_twilight", "highway",
    "time_in_second", "duration_seconds", "weather_category",
]

# Categorical model inputs that become one indicator column per level.
CATEGORICAL_FEATURES = ["side", "wind_direction", "timezone", "start_day_of_week"]

SEVERITY_CLASSES = [1, 2, 3, 4]

# Seed of the shared train/test split and of oversampling.
MODEL_SEED = 78
