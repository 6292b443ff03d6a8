"""Raw JSON-line deliveries: parsing, coercion and contract checks.

A line is one record as a JSON object with the keys ``external_record_id``,
``event_ts``, ``customer_id``, ``amount``, ``status`` and ``payload``. Lines
are parsed once with the record schema, every field read as raw text, so
that one projection both coerces values and finds every violation. Blank
lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import json_keys, lenient_timestamp
from feedlens.schemas import RECORD_FIELDS

RAW_SCHEMA = "struct<" + ", ".join(f"{name}: string" for name in RECORD_FIELDS) + ">"


def non_blank(drops: DataFrame) -> DataFrame:
    """Lines that hold more than white space."""
    return drops.where(~F.col("line").rlike(r"^\s*$"))


def parse_lines(drops: DataFrame) -> DataFrame:
    """Non-blank lines with their top-level keys (NULL unless a JSON object) and raw field texts."""
    return non_blank(drops).select(
        "batch_id",
        "line_no",
        "line",
        json_keys(F.col("line")).alias("keys"),
        F.from_json("line", RAW_SCHEMA).alias("raw"),
    )


def _raw(field: str) -> Column:
    return F.col(f"raw.{field}")


#: A JSON number, or the same as text.
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def amount_value(raw_amount: Column) -> Column:
    """Amount as decimal(12,2), rounded half up; NULL for null, NaN or text that is not a number."""
    text = F.trim(raw_amount)
    return F.when(text.rlike(_NUMBER), text.try_cast("decimal(12,2)"))


def amount_uncastable(raw_amount: Column) -> Column:
    """Whether an amount is neither NaN nor a number that decimal(12,2) can hold."""
    return raw_amount.isNotNull() & (F.trim(raw_amount) != "NaN") & amount_value(raw_amount).isNull()


def event_ts_uncastable(raw_ts: Column) -> Column:
    return raw_ts.isNotNull() & lenient_timestamp(raw_ts).isNull()


def coerce_lines(parsed: DataFrame) -> DataFrame:
    """Typed records of every line that is a JSON object; missing keys and bad values become NULL."""
    objects = parsed.where(F.col("keys").isNotNull())
    return objects.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("line_no").cast("int").alias("line_no"),
        _raw("external_record_id").alias("external_record_id"),
        lenient_timestamp(_raw("event_ts")).alias("event_ts"),
        _raw("customer_id").alias("customer_id"),
        amount_value(_raw("amount")).alias("amount"),
        _raw("status").alias("status"),
        _raw("payload").alias("payload"),
    )


def _finding(column, check: str, value) -> Column:
    return F.struct(
        (column if isinstance(column, Column) else F.lit(column).cast("string")).alias("column"),
        F.lit(check).alias("check"),
        (value if isinstance(value, Column) else F.lit(value).cast("string")).alias("value"),
    )


def line_failures(parsed: DataFrame) -> DataFrame:
    """Every contract violation of the lines, all collected rather than stopping at the first.

    Checks: ``not_json`` (not a JSON object), ``extra_column`` (a key beyond
    the six, once per delivery and key), ``uncastable`` (amount or event_ts
    that cannot be read) and ``null_payload``.
    """
    not_json = parsed.where(F.col("keys").isNull()).select(
        "batch_id", "line_no", F.inline(F.array(_finding(F.lit(None).cast("string"), "not_json", F.col("line"))))
    )
    objects = parsed.where(F.col("keys").isNotNull())
    row_level = F.filter(
        F.array(
            F.when(amount_uncastable(_raw("amount")), _finding("amount", "uncastable", _raw("amount"))),
            F.when(event_ts_uncastable(_raw("event_ts")), _finding("event_ts", "uncastable", _raw("event_ts"))),
            F.when(_raw("payload").isNull(), _finding("payload", "null_payload", F.lit(None).cast("string"))),
        ),
        lambda f: f.isNotNull(),
    )
    values = objects.select("batch_id", "line_no", F.inline(row_level))
    known = F.array(*[F.lit(k) for k in RECORD_FIELDS])
    extra = (
        objects.select("batch_id", F.explode(F.array_except(F.col("keys"), known)).alias("key"))
        .distinct()
        .select(
            "batch_id",
            F.lit(None).cast("int").alias("line_no"),
            F.col("key").alias("column"),
            F.lit("extra_column").alias("check"),
            F.col("key").alias("value"),
        )
    )
    out = not_json.unionByName(values).unionByName(extra)
    return out.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("line_no").cast("int").alias("line_no"),
        "column",
        "check",
        "value",
    )
