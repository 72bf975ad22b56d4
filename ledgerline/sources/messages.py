"""Decoding message-bus records without stalling on bad ones.

Records carry Kafka's columns: ``key``, ``value`` (bytes), ``topic``,
``partition``, ``offset``, ``timestamp``. Values are UTF-8 JSON. A reader that
parses with a fixed schema would accept a number where a string is expected
and turn ``{}`` into an all-NULL row, so decoding here checks types exactly:
the value is parsed once into a VARIANT (``try_parse_json``, NULL on broken
syntax) and each field's JSON type is read with ``schema_of_variant``. Every
record ends as exactly one of: decoded, tombstone (NULL value), or error with
a reason text. All of it is built-in JVM expressions, row by row, with no
shuffle.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING = "string"
INTEGER = "integer"
DECIMAL_TEXT = "decimal_text"
TIME_TEXT = "time_text"

# 'YYYY-MM-DD HH:MM:SS.mmm', the output topics' time format.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    required: bool = False


TRANSACTION_IMAGE_FIELDS = [
    Field("transaction_id", STRING, required=True),
    Field("customer_id", INTEGER),
    Field("merchant_id", INTEGER),
    Field("amount", DECIMAL_TEXT),
    Field("currency", STRING),
    Field("status", STRING),
    Field("payment_method", STRING),
    Field("transaction_time", INTEGER),
    Field("updated_at", INTEGER),
]

CUSTOMER_IMAGE_FIELDS = [
    Field("customer_id", INTEGER, required=True),
    Field("full_name", STRING),
    Field("email", STRING),
    Field("city", STRING),
    Field("created_at", INTEGER),
]

ENRICHED_VALUE_FIELDS = [
    Field("customer_id", INTEGER),
    Field("customer_name", STRING),
    Field("customer_city", STRING),
    Field("merchant_id", INTEGER),
    Field("merchant_name", STRING),
    Field("merchant_category", STRING),
    Field("amount", DECIMAL_TEXT),
    Field("currency", STRING),
    Field("status", STRING),
    Field("payment_method", STRING),
    Field("transaction_time", TIME_TEXT, required=True),
]

REVENUE_KEY_FIELDS = [Field("window_start", TIME_TEXT, required=True), Field("merchant_id", INTEGER, required=True)]

REVENUE_VALUE_FIELDS = [
    Field("window_end", TIME_TEXT, required=True),
    Field("merchant_name", STRING),
    Field("merchant_category", STRING),
    Field("total_revenue", DECIMAL_TEXT),
    Field("transaction_count", INTEGER),
]

_SPARK_TYPES = {STRING: "string", INTEGER: "bigint", DECIMAL_TEXT: "decimal(15,2)", TIME_TEXT: "timestamp_ntz"}


def parse_json_bytes(col: Column | str) -> Column:
    """Bytes to VARIANT; NULL for NULL, non-UTF-8 or malformed JSON."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(F.is_valid_utf8(text), F.try_parse_json(text))


def json_type(v: Column, path: str) -> Column:
    """JSON type at ``path``: 'OBJECT<...>', 'STRING', 'BIGINT', 'VOID' (null), ...; NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(v, path).startswith("OBJECT"), F.lit(False))


def _text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _variant_struct(names) -> str:
    return "struct<" + ", ".join(f"{_q(n)}: variant" for n in names) + ">"


def leaf_object(text: Column, names: list[str]) -> Column:
    """Parse JSON text into a struct with one VARIANT per named field.

    One streaming parse per record; every field keeps its JSON type, so the
    checks below can tell a string from a number. A text that is not a JSON
    object gives a struct of NULLs.
    """
    return F.from_json(text, _variant_struct(names))


def leaf_struct(v: Column, names: list[str]) -> Column:
    """Cast an object VARIANT to a struct of VARIANT fields; NULL unless it is an object."""
    return F.try_variant_get(v, "$", _variant_struct(names))


def leaf_type(leaf: Column) -> Column:
    """JSON type of one field: 'STRING', 'BIGINT', 'OBJECT<...>', ...; NULL when absent or null."""
    return F.nullif(F.schema_of_variant(leaf), F.lit("VOID"))


# The checks below are generated as SQL text (cached per layout) and parsed by
# Spark in one call per column, instead of one call per expression node.


def _leaf(obj: str, name: str) -> str:
    return f"{_q(obj)}.{_q(name)}"


def probe(obj: str, name: str) -> str:
    """Name of the column holding the JSON type of field ``name`` of struct column ``obj``."""
    return f"_t_{obj}_{name}"


@functools.lru_cache(maxsize=None)
def _field_ok_sql(obj: str, field: Field) -> str:
    leaf, t = _leaf(obj, field.name), _q(probe(obj, field.name))
    if field.kind == STRING:
        typed = f"{t} = 'STRING'"
    elif field.kind == INTEGER:
        typed = f"{t} = 'BIGINT'"
    elif field.kind == DECIMAL_TEXT:
        typed = f"({t} = 'STRING' AND try_cast(try_variant_get({leaf}, '$', 'string') AS decimal(15,2)) IS NOT NULL)"
    else:
        typed = (
            f"({t} = 'STRING' AND coalesce(try_variant_get({leaf}, '$', 'string') RLIKE {_lit(TIME_TEXT_PATTERN)}, false)"
            f" AND try_variant_get({leaf}, '$', 'timestamp_ntz') IS NOT NULL)"
        )
    if field.required:
        return f"coalesce({typed}, false)"
    return f"coalesce({t} IS NULL OR {typed}, false)"


def with_probes(df: DataFrame, obj: str, fields: list[Field]) -> DataFrame:
    """Add one JSON-type column per field of ``obj``, so each type is computed once per record."""
    return df.selectExpr(
        "*", *[f"nullif(schema_of_variant({_leaf(obj, f.name)}), 'VOID') AS {_q(probe(obj, f.name))}" for f in fields]
    )


@functools.lru_cache(maxsize=None)
def _field_errors_sql(obj: str, fields: tuple[Field, ...], label: str) -> str:
    branches = []
    for f in fields:
        need = "required " if f.required else ""
        msg = f"{label}{f.name}: {need}field is missing or not {_describe(f.kind)}"
        branches.append(f"WHEN NOT {_field_ok_sql(obj, f)} THEN {_lit(msg)}")
    return "CASE " + " ".join(branches) + " END"


def field_errors(obj: str, fields: list[Field], label: str = "") -> Column:
    """The first failing field check of struct ``obj`` as a reason text, or NULL.

    Needs the probe columns added by :func:`with_probes`.
    """
    return F.expr(_field_errors_sql(obj, tuple(fields), label))


def _describe(kind: str) -> str:
    return {
        STRING: "a string",
        INTEGER: "an integer",
        DECIMAL_TEXT: "a decimal string fitting decimal(15,2)",
        TIME_TEXT: "a 'YYYY-MM-DD HH:MM:SS.mmm' time",
    }[kind]


def _typed_sql(leaf: str, field: Field) -> str:
    if field.kind == DECIMAL_TEXT:
        return f"try_cast(try_variant_get({leaf}, '$', 'string') AS decimal(15,2))"
    return f"try_variant_get({leaf}, '$', '{_SPARK_TYPES[field.kind]}')"


def typed_value(leaf: Column, field: Field) -> Column:
    """A field's value in its Spark type, NULL when absent or JSON null."""
    if field.kind == DECIMAL_TEXT:
        return F.try_variant_get(leaf, "$", "string").try_cast("decimal(15,2)")
    return F.try_variant_get(leaf, "$", _SPARK_TYPES[field.kind])


@functools.lru_cache(maxsize=None)
def _typed_struct_sql(obj: str, fields: tuple[Field, ...]) -> str:
    return "named_struct(" + ", ".join(f"{_lit(f.name)}, {_typed_sql(_leaf(obj, f.name), f)}" for f in fields) + ")"


def typed_struct(obj: str, fields: list[Field]) -> Column:
    return F.expr(_typed_struct_sql(obj, tuple(fields)))


UNREADABLE = ("value is not valid UTF-8", "value is not valid JSON", "value is not a JSON object")


def _unreadable_sql(value: str) -> str:
    text = f"CAST({_q(value)} AS string)"
    return (
        f"CASE WHEN NOT is_valid_utf8({text}) THEN {_lit(UNREADABLE[0])}"
        f" WHEN try_parse_json({text}) IS NULL THEN {_lit(UNREADABLE[1])}"
        f" WHEN NOT coalesce(startswith(schema_of_variant(try_parse_json({text})), 'OBJECT'), false) THEN {_lit(UNREADABLE[2])} END"
    )


def explain_problem(problem: str, value: str) -> Column:
    """Prefer 'not UTF-8 / not JSON / not an object' over a field message when that is the cause.

    The extra parse runs only for records already failing.
    """
    return F.expr(f"CASE WHEN {_q(problem)} IS NOT NULL THEN coalesce({_unreadable_sql(value)}, {_q(problem)}) END")


def _utf8_text(value: Column) -> Column:
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


ENVELOPE_KEYS = ["op", "ts_ms", "after", "before"]


@functools.lru_cache(maxsize=None)
def _envelope_problem_sql(fields: tuple[Field, ...], timed: bool) -> str:
    needs_after, needs_before = "_op IN ('r', 'c', 'u')", "_op IN ('u', 'd')"
    needs_time = "true" if timed else "false"
    reason = (
        "CASE WHEN NOT coalesce(_t_op = 'STRING' AND _op IN ('r', 'c', 'u', 'd'), false) THEN 'op is missing or not one of r, c, u, d'"
        f" WHEN {needs_time} AND NOT coalesce(_t_ts = 'BIGINT', false) THEN 'ts_ms is missing or not an integer'"
        f" WHEN {needs_after} AND _a IS NULL THEN 'after: image is missing or not an object'"
        f" WHEN {needs_before} AND _b IS NULL THEN 'before: image is missing or not an object' END"
    )
    after = _field_errors_sql("_a", fields, "after.")
    before = _field_errors_sql("_b", fields, "before.")
    return (
        f"CASE WHEN value IS NOT NULL THEN coalesce({reason}, CASE WHEN {needs_after} THEN {after} END,"
        f" CASE WHEN {needs_before} THEN {before} END) END"
    )


def decode_envelopes(messages: DataFrame, image_fields: list[Field], timed: bool = True) -> DataFrame:
    """Classify change-topic records and decode the usable ones.

    Adds ``outcome`` ('decoded', 'tombstone' or 'error'), ``op``, ``before``,
    ``after`` (typed structs, only the images the op needs), ``ts_ms`` and
    ``error``. Never fails on a bad record. ``op`` must be one of r, c, u, d
    and ``ts_ms`` an integer; the images the op needs (after for r, c, u;
    before for u, d) must be objects whose fields have the declared types.
    Unneeded images are not checked. Each record is parsed once; each field's
    JSON type is probed once, in one projection, and the checks read those
    columns. With ``timed`` false a record may lack ``ts_ms``, which the newest
    state does without.
    """
    fields = tuple(image_fields)
    names = [f.name for f in fields]
    env = messages.withColumn("_j", leaf_object(_utf8_text(F.col("value")), ENVELOPE_KEYS))
    env = env.select(
        "*",
        leaf_type(F.col("_j.op")).alias("_t_op"),
        leaf_type(F.col("_j.ts_ms")).alias("_t_ts"),
        F.try_variant_get(F.col("_j.op"), "$", "string").alias("_op"),
        leaf_struct(F.col("_j.after"), names).alias("_a"),
        leaf_struct(F.col("_j.before"), names).alias("_b"),
    )
    env = with_probes(with_probes(env, "_a", image_fields), "_b", image_fields)
    checked = env.withColumn("_p0", F.expr(_envelope_problem_sql(fields, timed)))
    classified = checked.withColumn("_problem", explain_problem("_p0", "value")).withColumn(
        "outcome", F.expr("CASE WHEN value IS NULL THEN 'tombstone' WHEN _problem IS NOT NULL THEN 'error' ELSE 'decoded' END")
    )
    return classified.selectExpr(
        *[_q(c) for c in messages.columns],
        "outcome",
        "CASE WHEN outcome = 'decoded' THEN _op END AS op",
        f"CASE WHEN outcome = 'decoded' AND _op IN ('u', 'd') THEN {_typed_struct_sql('_b', fields)} END AS before",
        f"CASE WHEN outcome = 'decoded' AND _op IN ('r', 'c', 'u') THEN {_typed_struct_sql('_a', fields)} END AS after",
        "CASE WHEN outcome = 'decoded' THEN try_variant_get(_j.ts_ms, '$', 'bigint') END AS ts_ms",
        "CASE WHEN outcome = 'error' THEN _problem END AS error",
    )


def decode_objects(messages: DataFrame, fields: list[Field], column: str = "value", prefix: str = "") -> DataFrame:
    """Classify records whose ``column`` must be one JSON object of ``fields``.

    Adds ``<prefix>outcome``, ``<prefix>error`` and ``<prefix>decoded`` (a
    typed struct, for decoded records only).
    """
    obj = f"_{prefix}o"
    parsed = messages.withColumn(obj, leaf_object(_utf8_text(F.col(column)), [f.name for f in fields]))
    parsed = with_probes(parsed, obj, fields)
    c = _q(column)
    checked = parsed.withColumn("_p0", F.expr(f"CASE WHEN {c} IS NOT NULL THEN {_field_errors_sql(obj, tuple(fields), '')} END"))
    out = f"{prefix}outcome"
    classified = checked.withColumn("_problem", explain_problem("_p0", column)).withColumn(
        out, F.expr(f"CASE WHEN {c} IS NULL THEN 'tombstone' WHEN _problem IS NOT NULL THEN 'error' ELSE 'decoded' END")
    )
    return (
        classified.withColumn(f"{prefix}error", F.expr(f"CASE WHEN {_q(out)} = 'error' THEN _problem END"))
        .withColumn(f"{prefix}decoded", F.expr(f"CASE WHEN {_q(out)} = 'decoded' THEN {_typed_struct_sql(obj, tuple(fields))} END"))
        .drop("_p0", "_problem", obj, *[probe(obj, f.name) for f in fields])
    )


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows meeting ``condition``, evaluated on the finished columns.

    A plain ``where`` on a classification column is pushed below the
    projections that compute it, which re-inlines every type probe into the
    filter and evaluates the decoding twice. Selecting through a generator
    keeps the condition above them.
    """
    keep = F.explode(F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", keep.alias("_keep")).drop("_keep")


def distinct_records(messages: DataFrame) -> DataFrame:
    """One copy of each record; a record read twice has the same topic, partition and offset."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def dead_letter_rows(failed: DataFrame, source_table: str | Column, ingested_at: Column, *more: str) -> DataFrame:
    """Dead-letter rows for records with an error: origin, position, reason, the raw bytes, and ``more`` of the record's columns."""
    src = F.lit(source_table) if isinstance(source_table, str) else source_table
    return rows_where(failed, F.col("outcome") == "error").select(
        ingested_at.alias("ingested_at"),
        src.alias("source_table"),
        "topic",
        F.col("partition").cast("bigint").alias("partition"),
        "offset",
        "error",
        F.col("value").alias("raw_message"),
        *more,
    )
