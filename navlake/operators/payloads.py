"""Flatten landed NAV payload files into typed rows, with a reason for everything refused.

A payload is a JSON document ``{"meta": {...}, "data": [{"date", "nav"}, ...]}``
landed under ``{code}.json`` (full history) or ``{code}_{yyyy-mm-dd}.live.json``
(latest value). Everything here is a narrow, per-file transformation: no
shuffle. Each body is parsed with declared types, so that text which looks like
an object or array isn't taken for one; a body with an element that isn't an
object is parsed again element by element, so that it costs only that element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake.functions.dates import parse_iso_date, parse_nav_date, utc_day
from navlake.functions.numbers import digits_to_long, parse_nav

# Element-level reasons.
BAD_DATE, BAD_NAV = "bad_date", "bad_nav"
# A live file whose name carries no real fetch day.
BAD_NAME_DATE = "bad_name_date"

_META = T.StructType([
    T.StructField("fund_house", T.StringType()),
    T.StructField("scheme_type", T.StringType()),
    T.StructField("scheme_category", T.StringType()),
    T.StructField("scheme_code", T.StringType()),
    T.StructField("scheme_name", T.StringType()),
])
# _text holds the original of an element that was parsed on its own.
_ELEMENT = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("nav", T.StringType()),
    T.StructField("_text", T.StringType()),
])
_META_ONLY = T.StructType([T.StructField("meta", _META)])
_DATA_ONLY = T.StructType([T.StructField("data", T.ArrayType(_ELEMENT))])
_DATA_TEXTS = T.StructType([T.StructField("data", T.ArrayType(T.StringType()))])
META_FIELDS = ("fund_house", "scheme_type", "scheme_category", "scheme_name")


def describe_names(files: DataFrame) -> DataFrame:
    """What a landed file's name says, without reading its body.

    Adds ``is_payload`` (name ends in ``.json``), ``kind`` (``live`` for
    ``.live.json``, else ``history``; NULL when not a payload), ``name_code``
    (the digits before the first ``_`` or ``.json``) and ``name_date`` (the
    real ``yyyy-MM-dd`` day between ``_`` and ``.live.json`` of a live file).
    """
    name = F.col("file_name")
    is_payload = name.endswith(".json")
    is_live = name.endswith(".live.json")
    stem = F.when(is_payload, F.regexp_extract(name, r"^([^_]*?)(?:_|\.json$)", 1))
    date_text = F.when(is_live, F.regexp_extract(name, r"^[^_]*_(.*)\.live\.json$", 1))
    return files.withColumns({
        "is_payload": is_payload,
        "kind": F.when(is_live, F.lit("live")).when(is_payload, F.lit("history")),
        "name_code": digits_to_long(stem),
        "name_date": F.when(F.locate("_", name) > 0, parse_iso_date(date_text)),
    })


def is_json_object(body: Column) -> Column:
    """True for text that is one JSON object and nothing else."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(body.rlike(r"^\s*\{") & alone, F.lit(False))


def parse_files(payloads: DataFrame) -> DataFrame:
    """One row per landed file with its name facts, parsed meta and raw elements.

    Adds ``file_reason``: the first of ``not_payload``, ``bad_json``,
    ``no_meta``, ``bad_code``, ``no_data`` that applies, NULL for a file
    whose elements are to be checked. ``scheme_code`` is the meta code as
    a JSON integer or a string of digits; ``elements`` the ``data`` array.
    """
    named = describe_names(payloads)
    is_object = F.col("is_payload") & is_json_object(F.col("body"))
    alone = F.transform(F.from_json("body", _DATA_TEXTS)["data"], _parse_element)
    with_parts = parse_once(named.withColumn("_is_object", is_object)).select(
        "*",
        F.when(F.col("_is_object"), F.from_json("body", _META_ONLY)["meta"]).alias("meta"),
        F.when(F.col("_is_object"), F.coalesce(F.from_json("body", _DATA_ONLY)["data"], alone)).alias("elements"),
    ).withColumn("scheme_code", digits_to_long(F.col("meta.scheme_code")))
    reason = (F.when(~F.col("is_payload"), F.lit("not_payload"))
              .when(~F.col("_is_object"), F.lit("bad_json"))
              .when(F.col("meta").isNull(), F.lit("no_meta"))
              .when(F.col("scheme_code").isNull(), F.lit("bad_code"))
              .when(F.coalesce(F.size("elements"), F.lit(0)) <= 0, F.lit("no_data")))
    out = with_parts.withColumn("file_reason", reason)
    return parse_once(out.select(
        "payload_id", "file_name", "landed_at", "is_payload", "kind", "name_code", "name_date",
        "file_reason", "scheme_code",
        *[F.col("meta").getField(f).alias(f) for f in META_FIELDS],
        F.when(F.col("file_reason").isNull(), F.col("elements")).alias("elements"),
        F.when(F.col("file_reason").isNotNull() | unreal_name_day(), F.col("body")).alias("rejected_body"),
    ))


def _parse_element(text: Column) -> Column:
    parsed = F.from_json(text, _ELEMENT)
    return F.struct(parsed["date"].alias("date"), parsed["nav"].alias("nav"), F.coalesce(text, F.lit("null")).alias("_text"))


def unreal_name_day() -> Column:
    """True for a live file whose name has no real day; it is refused as a whole."""
    return (F.col("kind") == "live") & F.col("name_date").isNull()


def parse_once(df: DataFrame) -> DataFrame:
    """Emit each row through a one-row generator, so parsing runs once per file.

    Catalyst pushes filters below projections by inlining the projected
    expressions; a filter on ``file_reason`` would then re-run the JSON
    parse for every reference. Filters cannot move below a generator that
    produces the columns they test, so consumers' filters stay above the
    parse.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def explode_elements(files: DataFrame) -> DataFrame:
    """One row per data element of the files that passed the file checks.

    Adds ``pos``, ``nav_date``, ``nav`` and ``element_reason`` (``bad_date``
    or ``bad_nav``, NULL when accepted) and the element's raw JSON.
    """
    good = files.where(F.col("file_reason").isNull())
    exploded = good.select(
        "payload_id", "file_name", "landed_at", "kind", "name_date", "scheme_code",
        *META_FIELDS, F.posexplode("elements").alias("pos", "e"))
    nav_date = parse_nav_date(F.col("e.date"))
    nav = parse_nav(F.col("e.nav"))
    return exploded.select(
        "payload_id", "file_name", "landed_at", "kind", "name_date", "scheme_code", *META_FIELDS, "pos",
        nav_date.alias("nav_date"), nav.alias("nav"),
        F.when(nav_date.isNull(), F.lit(BAD_DATE)).when(nav.isNull(), F.lit(BAD_NAV)).alias("element_reason"),
        F.coalesce("e._text", F.to_json("e"), F.lit("null")).alias("raw"))


def with_fetch_day(elements: DataFrame, live_day_fallback: bool = False) -> DataFrame:
    """Add ``fetched_on``: the name's day for live files, else the UTC day of ``landed_at``.

    Without ``live_day_fallback`` a live file whose name carries no real day
    gets NULL (and is refused by the loader); with it, the landing day is used.
    """
    landed = utc_day("landed_at")
    live_day = F.coalesce(F.col("name_date"), landed) if live_day_fallback else F.col("name_date")
    return elements.withColumn("fetched_on", F.when(F.col("kind") == "live", live_day).otherwise(landed))


def accepted_rows(elements: DataFrame) -> DataFrame:
    """Elements that become NAV rows (need ``with_fetch_day`` applied)."""
    return elements.where(F.col("element_reason").isNull() & F.col("fetched_on").isNotNull())


def file_rejects(files: DataFrame) -> DataFrame:
    """Rejects for whole files, live files without a real name day included; non-payload files are ignored."""
    reason = F.coalesce("file_reason", F.when(unreal_name_day(), F.lit(BAD_NAME_DATE)))
    return files.where(reason.isNotNull() & (reason != "not_payload")).select(
        F.lit("file").alias("source"), "payload_id", "scheme_code", F.col("rejected_body").alias("raw"), reason.alias("reason"))


def element_rejects(elements: DataFrame) -> DataFrame:
    """Rejects for single elements of the files that weren't rejected as a whole."""
    return elements.where(F.col("element_reason").isNotNull() & F.col("fetched_on").isNotNull()).select(
        F.lit("element").alias("source"), "payload_id", "scheme_code", "raw", F.col("element_reason").alias("reason"))


def reject_counts() -> Column:
    """A parsed file's (reason, elements) entries: its own reason with 0 elements, or one for each reason of its elements."""
    def of_elements(reason: str, refused: Callable[[Column], Column]) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.size(F.filter("elements", refused)).cast("long").alias("elements"))

    bad_date = of_elements(BAD_DATE, lambda e: parse_nav_date(e["date"]).isNull())
    bad_nav = of_elements(BAD_NAV, lambda e: parse_nav_date(e["date"]).isNotNull() & parse_nav(e["nav"]).isNull())
    whole = F.struct(F.col("file_reason").alias("reason"), F.lit(0).cast("long").alias("elements"))
    return (F.when(F.col("file_reason").isNotNull(), F.array(whole))
            .otherwise(F.filter(F.array(bad_date, bad_nav), lambda r: r["elements"] > 0)))


def _is_accepted(element: Column) -> Column:
    return parse_nav_date(element["date"]).isNotNull() & parse_nav(element["nav"]).isNotNull()


def accepted_count() -> Column:
    """How many of a parsed file's elements become NAV rows."""
    return F.coalesce(F.size(F.filter("elements", _is_accepted)), F.lit(0))


def has_accepted_element(files: DataFrame):
    """True for a file that passed the file checks and has at least one good element.

    Evaluated per file with a higher-order function, so no explode or
    shuffle is needed to find loaded files.
    """
    good = F.exists("elements", _is_accepted)
    return F.col("file_reason").isNull() & F.coalesce(good, F.lit(False))


def loaded_history_files(files: DataFrame) -> DataFrame:
    """History files with at least one accepted element: one row per file."""
    return (files.where((F.col("kind") == "history") & has_accepted_element(files))
            .select("payload_id", "scheme_code", "landed_at", *META_FIELDS))


def newest_metadata(history_files: DataFrame) -> DataFrame:
    """Per scheme, the meta of its newest loaded history file (landed_at, then payload_id)."""
    order = F.struct("landed_at", "payload_id")
    pick = F.max_by(F.struct(*META_FIELDS), order)
    return (history_files.groupBy("scheme_code").agg(pick.alias("m"))
            .select("m.fund_house", "m.scheme_type", "m.scheme_category", "scheme_code", "m.scheme_name"))
