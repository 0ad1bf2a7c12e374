"""Column layout of the listing record, the stored state and the change set."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one listing record, in contract order. `id` is the key; the other
# fifteen are the compared value columns.
RECORD_FIELDS = [
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
]
KEY = "id"
VALUE_COLUMNS = [c for c in RECORD_FIELDS if c != KEY]
DOUBLE_COLUMNS = {"longitude", "latitude"}
TEXT_VALUE_COLUMNS = [c for c in VALUE_COLUMNS if c not in DOUBLE_COLUMNS]
AUDIT_COLUMNS = ["created_at", "updated_at", "deleted_at"]
PARTITION_COLUMN = "state"

# Column order of the stored state table.
STATE_COLUMNS = ["id", "feed_id", *VALUE_COLUMNS, *AUDIT_COLUMNS]

# Lower-case 8-4-4-4-12 hexadecimal UUID text.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# Change types of a diff row.
INSERT, UPDATE, DELETE, REINSTATE, STILL_DELETED, UNCHANGED = (
    "insert",
    "update",
    "delete",
    "reinstate",
    "still_deleted",
    "unchanged",
)
ACTIONS = [INSERT, UPDATE, DELETE, REINSTATE]


def value_type(column: str) -> T.DataType:
    return T.DoubleType() if column in DOUBLE_COLUMNS else T.StringType()


STATE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("feed_id", T.LongType())]
    + [T.StructField(c, value_type(c)) for c in VALUE_COLUMNS]
    + [T.StructField(c, T.TimestampNTZType()) for c in AUDIT_COLUMNS]
)

RECORD_SCHEMA = T.StructType([T.StructField(c, value_type(c)) for c in RECORD_FIELDS])
