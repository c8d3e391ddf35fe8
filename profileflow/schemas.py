"""Field lists, widths and schemas shared by every job."""

from pyspark.sql import types as T

# The 13 fields of a flat profile, in the order the producer writes them.
FLAT_FIELDS = [
    "id", "first_name", "last_name", "gender", "address", "post_code", "email",
    "username", "dob", "registered_date", "phone", "picture", "age",
]

# Text fields of the flat profile (everything except the two dates and age).
FLAT_TEXT_FIELDS = [
    "id", "first_name", "last_name", "gender", "address", "post_code", "email",
    "username", "phone", "picture",
]

# The 11 columns of the stored users table, in table order.
STORED_COLUMNS = [
    "id", "first_name", "last_name", "gender", "address", "post_code", "email",
    "username", "registered_date", "phone", "picture",
]

# Column widths of the users table in characters: id VARCHAR(2250), others VARCHAR(250).
ID_WIDTH = 2250
TEXT_WIDTH = 250
COLUMN_WIDTHS = {c: (ID_WIDTH if c == "id" else TEXT_WIDTH) for c in STORED_COLUMNS}

# Stored text columns whose width is enforced on write (registered_date is typed).
WIDTH_CHECKED_COLUMNS = [c for c in STORED_COLUMNS if c != "registered_date"]

# The 17 leaves of an API profile (under results[0]) that flattening reads.
API_LEAVES = [
    "gender", "name.first", "name.last", "location.street.number",
    "location.street.name", "location.city", "location.state",
    "location.country", "location.postcode", "email", "login.uuid",
    "login.username", "dob.date", "dob.age", "registered.date", "phone",
    "picture.medium",
]

# Leaves the compact seven-field profile needs.
COMPACT_LEAVES = [
    "gender", "name.first", "name.last", "location.street.number",
    "location.street.name", "location.city", "location.state",
    "location.country", "location.postcode", "email",
]

# Characters dropped from the front of login.uuid to form the profile id.
UUID_PREFIX_LEN = 10

# Name of the topic the producer publishes to.
DEFAULT_TOPIC = "users_created"

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

STORED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STORED_COLUMNS])

TYPED_STORED_SCHEMA = T.StructType([
    T.StructField(c, T.TimestampType() if c == "registered_date" else T.StringType())
    for c in STORED_COLUMNS
])

# Columns that identify one topic message.
MESSAGE_KEY = ["topic", "partition", "offset"]
