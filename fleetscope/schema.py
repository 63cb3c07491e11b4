"""Column names and schemas of the telemetry data model."""

from pyspark.sql import types as T

# The ten reading fields of the wire format and of the landed CSV files, in their file order,
# followed by the optional free-text field.
READING_FIELDS = [
    "Timestamp", "Asset_ID", "Latitude", "Longitude", "Shipment_Status", "Traffic_Status",
    "Waiting_Time", "Asset_Utilization", "Logistics_Delay", "Logistics_Delay_Reason",
]
MESSAGE_FIELDS = READING_FIELDS + ["Remarks"]

TELEMETRY_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("Timestamp", T.TimestampType()),
    T.StructField("Asset_ID", T.StringType()),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
    T.StructField("Shipment_Status", T.StringType()),
    T.StructField("Traffic_Status", T.StringType()),
    T.StructField("Waiting_Time", T.IntegerType()),
    T.StructField("Asset_Utilization", T.DoubleType()),
    T.StructField("Logistics_Delay", T.IntegerType()),
    T.StructField("Logistics_Delay_Reason", T.StringType()),
    T.StructField("Remarks", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType(), False),
])

WIRE_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("value", T.StringType()),
])

TOPIC_SCHEMA = T.StructType([*WIRE_SCHEMA.fields, T.StructField("partition", T.IntegerType())])

DECODED_SCHEMA = T.StructType(
    [T.StructField("offset", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
     T.StructField("timestamp_ms", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS]
)

PLACES_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType(), False),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("town", T.StringType()),
    T.StructField("village", T.StringType()),
    T.StructField("county", T.StringType()),
])

CSV_LANDINGS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Typed reading columns of the landed CSV files; the text columns keep their raw text.
TYPED_READING_TYPES = {
    "Timestamp": T.TimestampType(),
    "Asset_ID": T.StringType(),
    "Latitude": T.DoubleType(),
    "Longitude": T.DoubleType(),
    "Shipment_Status": T.StringType(),
    "Traffic_Status": T.StringType(),
    "Waiting_Time": T.IntegerType(),
    "Asset_Utilization": T.DoubleType(),
    "Logistics_Delay": T.IntegerType(),
    "Logistics_Delay_Reason": T.StringType(),
    "Remarks": T.StringType(),
}
