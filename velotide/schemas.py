"""Column names and schemas shared by every job.

A bike is identified by (feed_id, system_id, bike_id); a snapshot by
(feed_id, system_update_time).  All times are UTC instants.
"""

from pyspark.sql import types as T

SNAPSHOT_KEY = ["feed_id", "system_update_time"]
BIKE_KEY = ["feed_id", "system_id", "bike_id"]
OBSERVATION_KEY = ["feed_id", "system_update_time", "system_id", "bike_id"]

# Values a snapshot lists for each bike, in table order.
ATTRIBUTES = [
    "lat", "lon", "is_reserved", "is_disabled", "vehicle_type_id", "last_reported",
    "current_range_meters", "station_id", "pricing_plan_id",
    "rental_uri_android", "rental_uri_ios",
]

OBSERVATION_COLUMNS = ["feed_id", "system_update_time", "system_id", "bike_id"] + ATTRIBUTES
STATE_COLUMNS = BIKE_KEY + ATTRIBUTES + ["is_free", "free_state_start"]
TRIP_COLUMNS = [
    "feed_id", "system_id", "bike_id", "start_time", "end_time",
    "start_lat", "start_lon", "end_lat", "end_lon", "pricing_plan_id",
]

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("feed_id", T.StringType(), False),
    T.StructField("system_update_time", T.TimestampType(), False),
    T.StructField("system_id", T.StringType(), False),
    T.StructField("bike_id", T.StringType(), False),
    T.StructField("lat", T.FloatType(), False),
    T.StructField("lon", T.FloatType(), False),
    T.StructField("is_reserved", T.BooleanType(), False),
    T.StructField("is_disabled", T.BooleanType(), False),
    T.StructField("vehicle_type_id", T.StringType(), False),
    T.StructField("last_reported", T.TimestampType(), False),
    T.StructField("current_range_meters", T.IntegerType(), False),
    T.StructField("station_id", T.StringType(), True),
    T.StructField("pricing_plan_id", T.StringType(), False),
    T.StructField("rental_uri_android", T.StringType(), False),
    T.StructField("rental_uri_ios", T.StringType(), False),
])

STATE_SCHEMA = T.StructType(
    [OBSERVATION_SCHEMA[c] for c in BIKE_KEY]
    + [T.StructField(f.name, f.dataType, True) for f in OBSERVATION_SCHEMA if f.name in ATTRIBUTES]
    + [T.StructField("is_free", T.BooleanType(), False),
       T.StructField("free_state_start", T.TimestampType(), True)]
)

TRIP_SCHEMA = T.StructType([
    T.StructField("feed_id", T.StringType(), False),
    T.StructField("system_id", T.StringType(), False),
    T.StructField("bike_id", T.StringType(), False),
    T.StructField("start_time", T.TimestampType(), False),
    T.StructField("end_time", T.TimestampType(), True),
    T.StructField("start_lat", T.FloatType(), False),
    T.StructField("start_lon", T.FloatType(), False),
    T.StructField("end_lat", T.FloatType(), True),
    T.StructField("end_lon", T.FloatType(), True),
    T.StructField("pricing_plan_id", T.StringType(), False),
])

TIMELINE_COLUMNS = ["feed_id", "system_update_time", "next_time", "n_bikes"]

# Feed document as published.  Numeric leaves are read as text so that
# numbers sent as JSON strings ("12000") can still be converted, and so that a
# value of the wrong JSON type fails only its own field.  Booleans must be
# JSON booleans, so they are declared boolean.
BIKE_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("bike_id", T.StringType()),
    T.StructField("system_id", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("is_reserved", T.BooleanType()),
    T.StructField("is_disabled", T.BooleanType()),
    T.StructField("vehicle_type_id", T.StringType()),
    T.StructField("last_reported", T.StringType()),
    T.StructField("current_range_meters", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("pricing_plan_id", T.StringType()),
    T.StructField("rental_uris", T.StructType([
        T.StructField("android", T.StringType()),
        T.StructField("ios", T.StringType()),
    ])),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("last_updated", T.StringType()),
    T.StructField("ttl", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("bikes", T.ArrayType(BIKE_DOCUMENT_SCHEMA)),
    ])),
    T.StructField("_corrupt_record", T.StringType()),
])

# Price list as published; numbers are read as text, since some feeds quote them.
PLAN_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("last_updated", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("plans", T.ArrayType(T.StructType([
            T.StructField("plan_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("currency", T.StringType()),
            T.StructField("price", T.StringType()),
            T.StructField("per_min_pricing", T.ArrayType(T.StructType([
                T.StructField(c, T.StringType()) for c in ("start", "rate", "interval", "end")]))),
        ]))),
    ])),
])
