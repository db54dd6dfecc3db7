"""The usage record: its columns, types and the labelled output line."""

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# The eight fields of a usage record, in file order.
USAGE_SCHEMA = StructType(
    [
        StructField("id", IntegerType()),
        StructField("date", StringType()),
        StructField("subscriber_type", StringType()),
        StructField("location", StringType()),
        StructField("neighborhood", StringType()),
        StructField("location_code", StringType()),
        StructField("location_value", StringType()),
        StructField("user_count", IntegerType()),
    ]
)

RECORD_COLUMNS = [f.name for f in USAGE_SCHEMA.fields]
STRING_COLUMNS = [f.name for f in USAGE_SCHEMA.fields if isinstance(f.dataType, StringType)]
INTEGER_COLUMNS = [f.name for f in USAGE_SCHEMA.fields if isinstance(f.dataType, IntegerType)]

KEY_COLUMN = "subscriber_type"
MEASURE_COLUMN = "user_count"
TOTAL_COLUMN = "total_user_count"

# Record name and field labels of the output line, in output order.  These are
# the exact texts downstream readers of the lines expect (note "neighborHood").
LINE_LABEL = "IbbWifi"
LINE_FIELDS = [
    ("id", "id"),
    ("date", "date"),
    ("subscriberType", "subscriber_type"),
    ("location", "location"),
    ("neighborHood", "neighborhood"),
    ("locationCode", "location_code"),
    ("locationValue", "location_value"),
    ("userCount", "user_count"),
    ("totalUserCount", "total_user_count"),
]
