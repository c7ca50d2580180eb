"""Parse scheme-list (catalogue) responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ITEMS = T.ArrayType(T.StringType())
_ITEM = T.StructType([
    T.StructField("schemeCode", T.LongType()),
    T.StructField("schemeName", T.StringType()),
])


class CatalogResponseError(RuntimeError):
    """The catalogue response is unusable; the stored snapshot was left unchanged."""


def parse_catalog_pages(pages: DataFrame) -> DataFrame:
    """Rows ``(page, usable, items)`` from response pages ``(http_status, body)``.

    A page is usable when its status is 200 and its body is a JSON array.
    Items keep each element's raw JSON text so a bad element cannot hide
    the others.
    """
    alone = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    items = F.when(F.col("body").rlike(r"^\s*\[") & alone, F.from_json("body", _ITEMS))
    return pages.select(F.monotonically_increasing_id().alias("page"),
                        ((F.col("http_status") == 200) & items.isNotNull()).alias("usable"),
                        items.alias("items"))


def catalog_rows(parsed: DataFrame) -> DataFrame:
    """One row per element with an integer ``schemeCode``, bound by key name."""
    el = parsed.where("usable").select(F.explode("items").alias("raw"))
    item = F.from_json("raw", _ITEM)
    return (el.select(item.alias("i"))
            .where(F.col("i.schemeCode").isNotNull())
            .select(F.col("i.schemeCode").alias("scheme_code"), F.col("i.schemeName").alias("scheme_name")))
