"""Record shapes of the weather and sensor pipelines.

Every reader in the package declares its schema instead of inferring it, so a
dirty cell can only null a field, never change a column's type, and no extra
pass over the input is spent on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Station day, as stored in the station source table and its targets.
STATION_COLUMNS = [
    "station_id",
    "date",
    "min_temp",
    "max_temp",
    "avg_humidity",
    "precipitation_mm",
    "loaded_time",
]
STATION_KEY = ["station_id", "date"]
STATION = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("min_temp", T.DoubleType()),
        T.StructField("max_temp", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("loaded_time", T.TimestampType()),
    ]
)

# Load watermark control table.
TRACKER = T.StructType([T.StructField("last_loaded_time", T.TimestampType())])

# Sensor reading columns as written in a landing CSV file, header order.
SENSOR_FIELDS = [
    "Sensor_id",
    "location",
    "timestamp",
    "temp_celsius",
    "humidity_percent",
    "rain_mm",
]
SENSOR_MEASURES = ["temp_celsius", "humidity_percent", "rain_mm"]

# One line of a landing file with its lineage, every field still text.
SENSOR_LINE = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in SENSOR_FIELDS]
)

# A typed sensor reading.
SENSOR_READING = T.StructType(
    [
        T.StructField("Sensor_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("temp_celsius", T.DoubleType()),
        T.StructField("humidity_percent", T.DoubleType()),
        T.StructField("rain_mm", T.DoubleType()),
    ]
)

# Listing of the landing folder.
LANDED_FILE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("has_header", T.BooleanType()),
    ]
)

# A captured weather-API call.
API_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The part of an API response body that becomes an observation.
RESPONSE_BODY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField(
            "coord",
            T.StructType(
                [T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
            ),
        ),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("humidity", T.IntegerType()),
                    T.StructField("pressure", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
        T.StructField(
            "weather",
            T.ArrayType(T.StructType([T.StructField("description", T.StringType())])),
        ),
    ]
)

# A message as a topic source delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
MESSAGE_ID = ["topic", "partition", "offset"]

# The nine fields of an observation message, in message order.
OBSERVATION_FIELDS = [
    "location_timestamp",
    "city",
    "latitude",
    "longitude",
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
    "weather_description",
]
OBSERVATION = T.StructType(
    [
        T.StructField("location_timestamp", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("weather_description", T.StringType()),
    ]
)

# An observation as landed in Parquet: the nine fields plus its event time.
STORED_OBSERVATION = T.StructType(
    OBSERVATION.fields + [T.StructField("loaded_time", T.TimestampType())]
)
STORED_OBSERVATION_COLUMNS = OBSERVATION_FIELDS + ["loaded_time"]
