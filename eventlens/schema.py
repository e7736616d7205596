"""The news-event record layout.

An export line carries 58 tab-separated fields in a fixed order. Two actor
code groups and three geography groups are flattened to ``<group>_<child>``
column names. This module is the single place that layout is written down;
readers, parsers and schema checks all derive from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Children of an actor code group, in field order.
CODE_CHILDREN = [
    ("code", "string"),
    ("name", "string"),
    ("countryCode", "string"),
    ("knownGroupCode", "string"),
    ("ethnicCode", "string"),
    ("religion1Code", "string"),
    ("religion2Code", "string"),
    ("type1Code", "string"),
    ("type2Code", "string"),
    ("type3Code", "string"),
]

# Children of a geography group, in field order.
GEO_CHILDREN = [
    ("type", "int"),
    ("name", "string"),
    ("countryCode", "string"),
    ("adm1Code", "string"),
    ("lat", "double"),
    ("long", "double"),
    ("featureId", "int"),
]


def _group(prefix: str, children: list[tuple[str, str]]) -> list[tuple[str, str]]:
    return [(f"{prefix}_{child}", kind) for child, kind in children]


# The 58 columns of an event, in the order fields appear on an export line.
EVENT_LAYOUT: list[tuple[str, str]] = (
    [
        ("globalEventID", "bigint"),
        ("day", "date"),
        ("month", "int"),
        ("year", "int"),
        ("fracDate", "double"),
    ]
    + _group("actor1Code", CODE_CHILDREN)
    + _group("actor2Code", CODE_CHILDREN)
    + [
        ("isRoot", "boolean"),
        ("eventCode", "string"),
        ("eventBaseCode", "string"),
        ("eventRootCode", "string"),
        ("quadClass", "int"),
        ("goldstein", "double"),
        ("numMentions", "int"),
        ("numSources", "int"),
        ("numArticles", "int"),
        ("avgTone", "double"),
    ]
    + _group("actor1Geo", GEO_CHILDREN)
    + _group("actor2Geo", GEO_CHILDREN)
    + _group("eventGeo", GEO_CHILDREN)
    + [
        ("dateAdded", "date"),
        ("sourceUrl", "string"),
    ]
)

EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_LAYOUT]
N_FIELDS = len(EVENT_LAYOUT)

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in EVENT_LAYOUT]
)

# Columns of one profile row, in export order.
PROFILE_COLUMNS = [
    "country",
    "religionPrefix",
    "actorNumber",
    "count",
    "avgGoldstein",
    "avgAvgTone",
    "quadClass1Percentage",
    "quadClass2Percentage",
    "quadClass3Percentage",
    "quadClass4Percentage",
    "windowIndex",
    "windowStart",
]

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("religionPrefix", T.StringType()),
        T.StructField("actorNumber", T.IntegerType()),
        T.StructField("count", T.LongType()),
        T.StructField("avgGoldstein", T.DoubleType()),
        T.StructField("avgAvgTone", T.DoubleType()),
        T.StructField("quadClass1Percentage", T.DoubleType()),
        T.StructField("quadClass2Percentage", T.DoubleType()),
        T.StructField("quadClass3Percentage", T.DoubleType()),
        T.StructField("quadClass4Percentage", T.DoubleType()),
        T.StructField("windowIndex", T.LongType()),
        T.StructField("windowStart", T.LongType()),
    ]
)

_KINDS = {
    "long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(), "date": T.DateType(), "boolean": T.BooleanType(),
}


def row_schema(columns: str) -> T.StructType:
    """The schema that ``columns``, such as ``"id long, day date"``, describe; needs no session."""
    return T.StructType([T.StructField(name, _KINDS[kind]) for name, kind in (c.split() for c in columns.split(", "))])


# Header token that marks a column-name line in an export file.
HEADER_FIRST_TOKEN = "globalEventID"


def schema_report(table: DataFrame) -> DataFrame:
    """One row per expected column position: expected and actual name and type, and ``ok``."""
    actual = [(f.name, f.dataType.simpleString()) for f in table.schema.fields]
    rows = []
    for pos, (name, kind) in enumerate(EVENT_LAYOUT):
        a_name, a_type = actual[pos] if pos < len(actual) else (None, None)
        rows.append((pos, name, kind, a_name, a_type, a_name == name and a_type == kind))
    return table.sparkSession.createDataFrame(
        rows,
        "position int, expectedName string, expectedType string, actualName string, actualType string, ok boolean",
    )


def require_event_schema(table: DataFrame, by_position: bool = False) -> DataFrame:
    """Return ``table`` if it has every event column with its type; raise otherwise.

    With ``by_position`` the columns must also be in layout order.
    """
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    if by_position:
        bad = [r for r in schema_report(table).collect() if not r.ok]
        problems = [f"{r.position}:{r.expectedName}" for r in bad]
    else:
        problems = [name for name, kind in EVENT_LAYOUT if types.get(name) != kind]
    if problems:
        raise ValueError(f"event table does not match the 58-column layout: {problems}")
    return table
