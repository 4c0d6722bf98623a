"""Fields of an app log line.

A line is one JSON object: ``common`` (device attributes), either ``start``
(an app launch) or ``page`` (a page view), optional ``displays`` (items shown
on the page), and ``ts`` in epoch milliseconds. The line is parsed once into a
variant; every field is read from it with a typed path, so one malformed field
never hides the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_line(line: Column) -> Column:
    """The line as a variant; null when it is not JSON."""
    return F.try_parse_json(line)


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_valid_event(v: Column) -> Column:
    """A usable event: a JSON object with a non-empty string ``common.mid``
    and an integer ``ts``."""
    mid = _get(v, "$.common.mid", "string")
    return F.coalesce(
        (_json_type(v, "$.common.mid") == "STRING")
        & (F.length(mid) > 0)
        & (_json_type(v, "$.ts") == "BIGINT"),
        F.lit(False),
    )


def may_claim_new(line: Column) -> Column:
    """False only for lines whose ``is_new`` can't be "1", told without parsing.

    The name or the value may be written with escapes, so lines that hold any pass.
    """
    return line.rlike(r'"is_new"\s*:\s*"?1') | line.contains("\\u")


def has_start(v: Column) -> Column:
    """True when ``start`` is an object with at least one key."""
    keys = F.cardinality(_get(v, "$.start", "map<string,variant>"))
    return F.coalesce(keys > 0, F.lit(False))


DISPLAY_TYPE = ("array<struct<display_type:string,item:string,item_type:string,"
                "order:int,pos_id:int>>")


def displays(v: Column) -> Column:
    """The ``displays`` array, each element read field by field."""
    elements = _get(v, "$.displays", "array<variant>")
    return F.transform(elements, lambda e: F.struct(
        _get(e, "$.display_type", "string").alias("display_type"),
        _get(e, "$.item", "string").alias("item"),
        _get(e, "$.item_type", "string").alias("item_type"),
        _get(e, "$.order", "int").alias("order"),
        _get(e, "$.pos_id", "int").alias("pos_id"),
    ))


def event_fields(v: Column) -> list[Column]:
    """All event fields the jobs use, as named columns."""
    return [
        _get(v, "$.common.mid", "string").alias("mid"),
        _get(v, "$.ts", "bigint").alias("ts"),
        _get(v, "$.common.uid", "string").alias("uid"),
        _get(v, "$.common.is_new", "string").alias("is_new"),
        _get(v, "$.common.vc", "string").alias("vc"),
        _get(v, "$.common.ch", "string").alias("ch"),
        _get(v, "$.common.ar", "string").alias("ar"),
        has_start(v).alias("is_start"),
        _get(v, "$.start.entry", "string").alias("start_entry"),
        _get(v, "$.start.loading_time", "bigint").alias("start_loading_time"),
        _get(v, "$.page.page_id", "string").alias("page_id"),
        _get(v, "$.page.last_page_id", "string").alias("last_page_id"),
        _get(v, "$.page.during_time", "bigint").alias("during_time"),
        _get(v, "$.page.item", "string").alias("page_item"),
        _get(v, "$.page.item_type", "string").alias("page_item_type"),
        displays(v).alias("displays"),
    ]


def with_common_field(line: Column, field: str, value: Column) -> Column:
    """The line's JSON with ``common.<field>`` set to the string ``value``.

    Every other field keeps its value and type; only key order may change.
    """
    v = F.try_parse_json(line)
    top = _get(v, "$", "map<string,variant>")
    common = _get(v, "$.common", "map<string,variant>")
    new_value = F.try_parse_json(F.to_json(F.array(value)))
    new_common = F.map_concat(
        F.map_filter(common, lambda k, _: k != F.lit(field)),
        F.create_map(F.lit(field), F.try_variant_get(new_value, "$[0]", "variant")),
    )
    new_top = F.map_concat(
        F.map_filter(top, lambda k, _: k != F.lit("common")),
        F.create_map(F.lit("common"), F.to_variant_object(new_common)),
    )
    return F.to_json(new_top)
