"""Landed sensor-API responses: location listings and latest-value calls.

The API is polled by an outside process that lands each raw HTTP response as a
row (``poll_id``, ``requested_at``, ``http_status``, ``body`` and, for latest
calls, ``location_id``). These functions parse the bodies with declared JSON
schemas and flatten them to one row per listed location or returned reading.

A body that is not valid JSON or has no ``results`` array yields no rows,
whatever its status says; a bad body loses only itself. Elements of ``results``
(and of ``sensors``) are parsed one by one, so an element that is no object gives
a row of nulls and leaves the others as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.functions.columns import is_json, parse_utc
from aqzone.session import deal

# Only the keys the pipeline reads are declared; all others are skipped by the parser.
SENSOR_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("parameter", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("units", T.StringType()),
    ])),
])

# Lists are declared as lists of JSON texts; their elements are parsed by themselves.
LOCATION_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("coordinates", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("isMonitor", T.StringType()),
    T.StructField("sensors", T.ArrayType(T.StringType())),
])

READING_TYPE = T.StructType([
    T.StructField("sensorsId", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("datetime", T.StructType([T.StructField("utc", T.StringType())])),
])

BODIES = T.ArrayType(T.StructType([T.StructField("results", T.ArrayType(T.StringType()))]))

LISTING_KEY = ["poll_id"]
LATEST_KEY = ["poll_id", "location_id"]
BODY_BYTES_PER_TASK = 64 << 20


def distinct_latest(latest_responses: DataFrame) -> DataFrame:
    """One landed latest call per poll and location; copies are identical rows."""
    return latest_responses.dropDuplicates(LATEST_KEY)


def _without_copies(landed: DataFrame, key: list[str], parsed: list[str | Column]) -> DataFrame:
    """The ``parsed`` columns of the responses, those of landed copies only once.

    Copies are brought together but dropped only when parsed, since sorting whole bodies would
    need memory for all the text of a task, and before lists become rows, which are many more.
    """
    size = landed.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    return deal(landed, size, BODY_BYTES_PER_TASK, key).select(*parsed).dropDuplicates(key)


def _results() -> Column:
    """``results`` of a body that is one valid JSON object, as a list of JSON texts, else NULL.

    Every body is parsed only once, as the first of two elements of an array. Spark's parser
    ignores what follows the end of the array; the second element holds a checksum of the
    body, so finding it there shows that the body is one value with nothing after it.
    """
    body = F.col("body")
    checksum = F.xxhash64(body).cast("string")
    text = F.concat(F.lit("["), body, F.lit(',{"results":["'), checksum, F.lit('"]}]'))
    read = F.from_json(text, BODIES, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The parsed array is used several times; as a list element it is computed once.
    whole = lambda r: (F.size(r) == 2) & (F.get(F.get(r, F.lit(1)).getField("results"), F.lit(0)) == checksum)
    return F.get(F.transform(F.array(read), lambda r: F.when(whole(r), F.get(r, F.lit(0)).getField("results"))), F.lit(0))


def _object(text: Column, schema: T.StructType) -> Column:
    """A JSON object with the fields of ``schema``; NULL for any other value."""
    return F.when(text.startswith("{"), F.from_json(text, schema))


def _by_id(elements: Column) -> Column:
    """Elements that have an ``id``, as ``struct(id, i, e)`` in order of id and 0-based position ``i``.

    Sorting brings equal ids together, so the cost stays in proportion to the list; it
    works inside one row, without a shuffle.
    """
    return F.array_sort(F.filter(F.transform(elements, lambda e, i: F.struct(
        e.getField("id").alias("id"), i.alias("i"), e.alias("e"))), lambda x: x.getField("id").isNotNull()))


def _later_wins(numbered: str) -> Column:
    """Of the elements of a column made by ``_by_id``, only the last of each id."""
    last = F.zip_with(numbered, F.slice(numbered, 2, F.greatest(F.size(numbered), F.lit(0))), lambda x, following: F.when(
        following.isNull() | (following.getField("id") != x.getField("id")), x))
    return F.filter(last, lambda x: x.isNotNull())


def listing_entries(location_responses: DataFrame, deduplicate: bool = True, current: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Elements of every listing's ``results``, with their sensors kept nested.

    With ``current``, a location id listed twice in one body keeps only its
    later entry and entries without an id are dropped; the sensors of a kept
    entry are likewise reduced to the later entry per sensor id.

    Parsed lists are columns of their own before anything reads them more than
    once, so that every text is parsed only once.
    """
    results = F.transform(_results(), lambda e: _object(e, LOCATION_TYPE))
    numbered = _by_id(results) if current else F.transform(results, lambda e, i: F.struct(i.alias("i"), e.alias("e")))
    parsed = ["poll_id", "requested_at", *keep, numbered.alias("numbered")]
    landed = _without_copies(location_responses, LISTING_KEY, parsed) if deduplicate else location_responses.select(*parsed)
    items = _later_wins("numbered") if current else F.col("numbered")
    x = F.col("x")
    loc = x.getField("e")
    sensors = F.transform(loc.getField("sensors"), lambda s: _object(s, SENSOR_TYPE))
    entries = landed.select("poll_id", "requested_at", *keep, F.explode(items).alias("x")).select(
        "poll_id", "requested_at", *keep, x.getField("i").cast("int").alias("pos"),
        loc.getField("id").alias("location_id"),
        loc.getField("name").alias("station_name"),
        loc.getField("coordinates").getField("longitude").alias("lon"),
        loc.getField("coordinates").getField("latitude").alias("lat"),
        F.coalesce(loc.getField("isMonitor") == "true", F.lit(False)).alias("is_monitor"),
        # The size of a missing list is -1 or NULL, as the session's ANSI mode has it.
        F.when(loc.getField("sensors").isNull(), 0).otherwise(F.size(loc.getField("sensors"))).cast("int").alias("sensor_count"),
        (_by_id(sensors) if current else sensors).alias("sensors"),
    )
    return entries.withColumn("sensors", F.transform(_later_wins("sensors"), lambda s: s.getField("e"))) if current else entries


def scan_locations(location_responses: DataFrame) -> DataFrame:
    """One row per poll and listed location: id, name, position and sensor count."""
    return listing_entries(location_responses).drop("sensors", "is_monitor")


def current_listing(location_responses: DataFrame, deduplicate: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per poll, one entry per location id (the later one when listed twice), sensors resolved likewise."""
    return listing_entries(location_responses, deduplicate, current=True, keep=keep)


def scan_latest(latest_responses: DataFrame, deduplicate: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per returned reading, tagged with its poll and location."""
    parsed = ["poll_id", "location_id", *keep, F.transform(_results(), lambda r: _object(r, READING_TYPE)).alias("results")]
    landed = _without_copies(latest_responses, LATEST_KEY, parsed) if deduplicate else latest_responses.select(*parsed)
    utc = F.col("r.datetime.utc")
    return landed.select("poll_id", "location_id", *keep, F.posexplode("results").alias("pos", "r")).select(
        "poll_id", "location_id", *keep, F.col("pos").cast("int").alias("pos"),
        F.col("r.sensorsId").alias("sensor_id"),
        F.col("r.value").alias("value"),
        utc.alias("utc_text"),
        parse_utc(utc).alias("measured_at"),
    )


def _verdicts(landed: DataFrame, source: str, location_id) -> DataFrame:
    results = _results()
    n = F.when(results.isNotNull(), F.size(results))
    verdict = (
        F.when(~is_json(F.col("body")), F.lit("unparsable"))
        .when(n.isNull(), F.lit("no_results"))
        .when(n == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return landed.select(
        F.lit(source).alias("source"), "poll_id", location_id.alias("location_id"),
        "http_status", "body", verdict.alias("verdict"),
        n.cast("int").alias("result_count"),
    )


def response_verdicts(location_responses: DataFrame, latest_responses: DataFrame) -> DataFrame:
    """Every distinct landed response with its verdict, copy count and body.

    verdict is ``unparsable`` (no complete JSON document), ``no_results`` (no
    top-level ``results`` array), ``empty`` or ``ok``.
    """
    keys = ["source", "poll_id", "location_id"]
    both = _verdicts(location_responses, "locations", F.lit(None).cast("bigint")).unionByName(
        _verdicts(latest_responses, "latest", F.col("location_id"))
    )
    # Copies are identical rows, so any copy stands for the response.
    return both.groupBy(*keys).agg(
        F.first("http_status").alias("http_status"),
        F.first("verdict").alias("verdict"),
        F.first("result_count").alias("result_count"),
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.first("body").alias("body"),
    )


def response_validation(location_responses: DataFrame, latest_responses: DataFrame) -> DataFrame:
    """The verdict table without bodies."""
    return response_verdicts(location_responses, latest_responses).drop("body")
