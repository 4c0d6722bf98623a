"""Row images of change records with numbers kept exactly as written.

Spark's JSON readers pass numbers through doubles or normalised decimals, so
``27.00`` would come back as ``27.0`` or ``27``. Money must stay as sent,
so these two helpers read the images with Python's JSON reader, which can
hand back the literal text of every number. They are Arrow-batched pandas
UDFs and run only on the change rows that need image text; everything else
about a change is read on the JVM side.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import MapType, StringType, StructField, StructType

# Ship this module's code with the UDFs, so Python workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXT_MAP = MapType(StringType(), StringType())
_IMAGES = StructType([StructField("before", _TEXT_MAP), StructField("after", _TEXT_MAP)])


class _Number(str):
    """A JSON number, holding its literal text."""


def _load(text):
    if text is None:
        return None
    try:
        return json.loads(text, parse_int=_Number, parse_float=_Number)
    except (ValueError, TypeError):
        return None


def _literal(value) -> str:
    """JSON text of a parsed value, numbers as they were written."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_literal(v)}"
                              for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_literal(v) for v in value) + "]"
    return json.dumps(value, ensure_ascii=False)


def _text(value):
    """Map value text: strings unquoted, null as null, anything else as JSON."""
    if value is None:
        return None
    if isinstance(value, str) and not isinstance(value, _Number):
        return value
    return _literal(value)


def _image(record, key: str) -> dict:
    image = record.get(key) if isinstance(record, dict) else None
    return image if isinstance(image, dict) else {}


@pandas_udf(_IMAGES)
def _image_texts(values: pd.Series) -> pd.DataFrame:
    befores, afters = [], []
    for text in values:
        record = _load(text)
        befores.append({k: _text(v) for k, v in _image(record, "before").items()})
        afters.append({k: _text(v) for k, v in _image(record, "after").items()})
    return pd.DataFrame({"before": befores, "after": afters})


@pandas_udf(StringType())
def _after_json(values: pd.Series, columns: pd.Series) -> pd.Series:
    out = []
    for text, cols in zip(values, columns):
        after = _image(_load(text), "after")
        keep = set(cols.split(",")) if cols is not None else set()
        out.append(_literal({k: v for k, v in after.items() if k in keep}))
    return pd.Series(out)


def image_texts(value: Column) -> Column:
    """``before`` and ``after`` of a change record as maps from field name to
    the field's JSON value as text; a missing image is an empty map."""
    return _image_texts(value)


def after_json(value: Column, sink_columns: Column) -> Column:
    """The ``after`` image restricted to the comma-separated ``sink_columns``
    (split literally), re-serialised with numbers and strings unchanged."""
    return _after_json(value, sink_columns)
