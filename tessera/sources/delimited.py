"""Comma-separated text with explicit schemas (no type inference)."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import SIGNED_WHOLE_NUMBER, field, parse_iso_date, parse_long, strip_ws

PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
#: How the text of a field becomes a value of each type a schema may name; null where it does not.
PARSERS = {
    "long": lambda text: parse_long(text, SIGNED_WHOLE_NUMBER),
    "double": lambda text: F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double")),
    "number": lambda text: text.try_cast("double"),  # also with an exponent
    "date": parse_iso_date,
    "string": lambda text: text,
}
OUTCOMES = ("ok", "missing", "bad")


def read_string_table(spark: SparkSession, path: str, names: list[str],
                      sep: str = ",") -> DataFrame:
    """Headerless delimited text as all-string columns, kept exactly as
    written (no trimming, no quote handling). Missing fields are null; the
    last one takes the rest of the line, separators included."""
    parts = F.split("value", re.escape(sep), len(names))
    return spark.read.text(path).select(*(F.get(parts, k).alias(n) for k, n in enumerate(names)))


def typed_fields(line: Column, schema: dict[str, str], sep: str = ",") -> list[Column]:
    """The fields of a delimited line under a declared schema, and how each was read.

    ``schema`` gives names and types (see ``PARSERS``) by position. Fields are
    trimmed; further ones are dropped. Each name is a column with the value, null
    if there is none, and ``<name>_outcome`` one with ``ok``, ``missing`` (absent
    or empty) or ``bad``.
    """
    parts, out = F.split(line, re.escape(sep)), []
    for k, (name, kind) in enumerate(schema.items()):
        text = strip_ws(F.coalesce(field(parts, k), F.lit("")))
        value = F.when(text != "", PARSERS[kind](text))
        out += [value.alias(name), F.when(text == "", "missing").when(value.isNull(), "bad").otherwise("ok").alias(f"{name}_outcome")]
    return out


def load_audit(typed: DataFrame, by: str, schema: dict[str, str]) -> DataFrame:
    """``(<by>, field, n_ok, n_missing, n_bad)`` for each field of rows with ``typed_fields``."""
    counts = [F.count_if(F.col(f"{name}_outcome") == outcome).alias(f"{name}_{outcome}") for name in schema for outcome in OUTCOMES]
    fields = F.array(*(F.struct(F.lit(name).alias("field"), *(F.col(f"{name}_{o}").alias(f"n_{o}") for o in OUTCOMES)) for name in schema))
    return typed.groupBy(by).agg(*counts).select(by, F.explode(fields).alias("f")).select(by, "f.*")


def read_typed_table(spark: SparkSession, path: str, schema: dict[str, str], sep: str = ",") -> DataFrame:
    """Headerless delimited text under a declared schema; values that do not read as their type are null."""
    return spark.read.text(path).select(*typed_fields(F.col("value"), schema, sep)).select(*schema)
