"""Declared schemas and readers for the source tables.

Every table is read with a declared schema: no inference pass over the data,
and a feed that changes type fails loudly instead of silently widening.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _L, _B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BUSINESS = _struct(
    ("business_id", _S), ("name", _S), ("address", _S), ("city", _S), ("state", _S),
    ("postal_code", _S), ("latitude", _D), ("longitude", _D), ("stars", _D),
    ("review_count", _L), ("is_open", _L), ("categories", _S))

REVIEW = _struct(
    ("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _D),
    ("useful", _L), ("funny", _L), ("cool", _L), ("text", _S), ("date", _TS),
    ("ingest_ts", _TS))

REVIEWER = _struct(
    ("user_id", _S), ("name", _S), ("review_count", _L), ("member_since", _TS),
    ("useful", _L), ("funny", _L), ("cool", _L), ("fans", _L), ("elite", _S),
    ("friends", _S), ("average_stars", _D))

CHECKIN = _struct(("business_id", _S), ("date", _S))

RESTAURANT = _struct(
    ("business_id", _S), ("alias", _S), ("name", _S), ("name_new", _S),
    ("is_claimed", _B), ("is_closed", _B), ("stars", _D), ("review_count", _L),
    ("price", _D), ("reviews_per_week", _D),
    ("categories_new", T.ArrayType(_struct(("alias", _S), ("title", _S)))),
    ("coordinates", _struct(("latitude", _D), ("longitude", _D))))

COUNTY_EDGE = _struct(
    ("fips", _S), ("county_name", _S), ("lon1", _D), ("lat1", _D), ("lon2", _D),
    ("lat2", _D))

LEXICON = _struct(("word", _S), ("tag", _S), ("is_stop", _B))

SCHEMAS: dict[str, T.StructType] = {
    "business": BUSINESS,
    "review": REVIEW,
    "reviewer": REVIEWER,
    "checkin": CHECKIN,
    "restaurant": RESTAURANT,
    "county_edge": COUNTY_EDGE,
    "lexicon": LEXICON,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


# Timestamps in the JSON feeds carry no zone; the date and time are separated
# by a space or by 'T'.
JSON_TIMES = "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]"


def read_json_table(spark: SparkSession, path: str,
                    schema: T.StructType | str | None = None) -> DataFrame:
    """Read a JSON Lines feed (the raw delivery format) with a declared schema.

    ``schema`` may be a table name from :data:`SCHEMAS`, a ``StructType`` or a
    DDL string.  Passing ``None`` falls back to inference, which costs a full
    extra pass and is meant only for exploration.
    """
    if isinstance(schema, str) and schema in SCHEMAS:
        schema = SCHEMAS[schema]
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("timestampNTZFormat", JSON_TIMES).json(path)


def parse_json_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns of JSON Lines text (column ``value``), and ``broken_line``.

    ``broken_line`` is NULL for an intact line.  A line that isn't one JSON
    object of the declared types keeps its text there, unchanged, and has no
    other value.  Blank lines are left out.
    """
    options = {"timestampNTZFormat": JSON_TIMES, "columnNameOfCorruptRecord": "broken_line"}
    row = F.from_json("value", T.StructType([*schema.fields, T.StructField("broken_line", _S)]), options)
    parsed = lines.where(F.trim("value") != "").select("value", row.alias("row"))
    broken = F.col("row").isNull() | F.col("row.broken_line").isNotNull()
    return parsed.select(*[F.when(~broken, F.col("row")[c]).alias(c) for c in schema.names],
                         F.when(broken, F.col("value")).alias("broken_line"))
