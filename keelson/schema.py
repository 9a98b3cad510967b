"""Column names, operation tags and record schemas shared by every module."""

from pyspark.sql import types as T

# Write operations a table accepts: log tables take APPEND, keyed tables UPSERT and DELETE.
APPEND = "APPEND"
UPSERT = "UPSERT"
DELETE = "DELETE"

# Change kinds of a keyed table's changelog: insert, update-before, update-after, delete.
INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"
DELETED = "-D"
CHANGE_KINDS = (INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETED)

# Position of a write: the write batch, then the order inside it.
VERSION = "_version"
SEQ = "_seq"
ORDER = (VERSION, SEQ)
# In tables that streams write: the source's write batch, which comes before ``_seq``; 0 for other writes.
FROM = "_from"
OP = "_op"
TS = "_ts"
BATCH = "_batch"
CHANGE = "_change"
SUB = "_sub"

PERSON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)
PERSON_FIELDS = tuple(PERSON.fieldNames())
PERSON_PAYLOAD = ("name", "age", "score")

PERSON_OUT = T.StructType(list(PERSON.fields) + [T.StructField("processed_time", T.LongType())])

PROFILE = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("visits", T.LongType()),
    ]
)
PERSON_FEED = T.StructType(
    list(PERSON.fields)
    + [
        T.StructField("profile", PROFILE),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

# Columns every stored write carries besides its record.
WRITE_META = T.StructType(
    [
        T.StructField(OP, T.StringType()),
        T.StructField(VERSION, T.LongType()),
        T.StructField(SEQ, T.LongType()),
        T.StructField(TS, T.TimestampType()),
        T.StructField(BATCH, T.StringType()),
    ]
)


def with_fields(schema: T.StructType, extra: T.StructType) -> T.StructType:
    """Concatenate two struct types, keeping field order."""
    return T.StructType(list(schema.fields) + list(extra.fields))


def write_order(columns) -> list[str]:
    """Those of a table's ``columns`` that tell a write's position, from the first that counts."""
    return [c for c in (VERSION, FROM, SEQ) if c in columns]


def key_columns(key) -> list[str]:
    """Names of a table's key columns, given as one name or as several."""
    return [key] if isinstance(key, str) else list(key)
