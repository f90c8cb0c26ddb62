"""Strict, schema-driven JSON decoding and keyed JSON encoding for batch and streaming data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from crankwatch.functions.entries import deduplicate_entry_keys
from crankwatch.functions.evaluation import evaluate_once
from crankwatch.schemas import ENTRIES

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+")'
_INEXACT_NUMBER = r"-?[0-9]++[.eE][-+0-9eE]++|-0"
_INEXACT_NUMBER_PREFILTER = rf"[:,\[]\s*+(?:{_INEXACT_NUMBER})"
_UP_TO_INEXACT_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"0-9]++|(?!{_INEXACT_NUMBER})[-0-9]++)*+)'
    rf"(?<number>{_INEXACT_NUMBER})"
)


def decode_json(
    df: DataFrame, schema: StructType | None = None, source_col: str = "payload"
) -> DataFrame:
    """Add ``is_object`` and one column for each field of ``schema``. No row is dropped.

    ``is_object`` is true if the entire payload is a single valid JSON object; otherwise all fields
    are null. Field names must match exactly, and duplicate keys resolve to the last value. Missing
    fields and type mismatches yield null, except that string fields accept any value as JSON text,
    with number literals preserved as written.

    A clean payload is parsed once. Spark does not distinguish syntax errors from type mismatches,
    so the few failed payloads are reparsed with an all-string schema, where only syntax can fail.
    """
    fields = schema.fields if schema else []
    string_fields = [StructField(field.name, StringType()) for field in fields]
    text = F.col(source_col).cast("string")
    typed, retry = F.col("_typed"), F.col("_retry")

    parsed = df.withColumn("_seal", F.concat(F.lit("<"), F.xxhash64(text), F.lit(">")))
    parsed = parsed.withColumn(
        "_typed", evaluate_once(_parse_with_sentinels(text, fields))
    )
    if fields:
        parsed = parsed.withColumn(
            "_spelt", evaluate_once(_parse_preserving_number_literals(text, fields))
        )
    if fields == string_fields:
        is_object = _is_single_object(typed)
    else:
        failed = typed["_error"].isNotNull()
        parsed = parsed.withColumn(
            "_retry",
            evaluate_once(F.when(failed, _parse_with_sentinels(text, string_fields))),
        )
        is_object = _is_single_object(typed) | _is_single_object(retry)

    values = {
        field.name: F.when(F.col("is_object"), _field_value(field, typed, retry))
        for field in fields
    }
    decoded = parsed.withColumn("is_object", is_object).withColumns(values)
    return decoded.drop("_seal", "_typed", "_spelt", "_retry")


def _parse_with_sentinels(text: Column, fields: Sequence[StructField]) -> Column:
    """Parse the text as the middle element of a JSON array, between two sentinel objects.

    Spark stops reading after the first value and would accept ``{} junk``. Both sentinels end up in
    a three-element array only if the text is exactly one value. They contain the payload's own
    hash, so the payload cannot forge them.
    """
    item_schema = StructType([*fields, StructField("_seal", StringType())])
    envelope_schema = (
        StructType().add("items", ArrayType(item_schema)).add("_error", StringType())
    )
    sentinel = F.concat(F.lit('{"_seal":"'), F.col("_seal"), F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_single_object(envelope: Column) -> Column:
    items = envelope["items"]
    first_matches, last_matches = (
        F.get(items, index)["_seal"].eqNullSafe(F.col("_seal")) for index in (0, 2)
    )
    is_single_value = first_matches & last_matches & (F.size(items) == 3)
    return (
        envelope["_error"].isNull()
        & _unwrap_object(envelope).isNotNull()
        & is_single_value
    )


def _unwrap_object(envelope: Column) -> Column:
    return F.get(envelope["items"], 1)


def _parse_preserving_number_literals(
    text: Column, fields: Sequence[StructField]
) -> Column:
    """Reparse the text if it may contain a number that Spark would normalize, such as ``47.50``.

    Each such number is wrapped in sentinels and quoted, then unwrapped in the parsed values.
    """
    sentinel = F.col("_seal")
    replacement = F.concat(
        F.lit('$1"'), sentinel, F.lit("${number}"), sentinel, F.lit('"')
    )
    escaped_text = F.regexp_replace(text, F.lit(_UP_TO_INEXACT_NUMBER), replacement)

    def strip_sentinels(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StringType):
            for marker in (
                F.concat(F.lit('"'), sentinel),
                F.concat(sentinel, F.lit('"')),
                sentinel,
            ):
                value = F.replace(value, marker)
        elif isinstance(data_type, ArrayType):
            return F.transform(
                value, lambda item: strip_sentinels(item, data_type.elementType)
            )
        elif isinstance(data_type, MapType):
            return F.transform_values(
                value, lambda _, item: strip_sentinels(item, data_type.valueType)
            )
        elif isinstance(data_type, StructType):
            field_values = [
                strip_sentinels(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*field_values))
        return value

    items = strip_sentinels(
        _parse_with_sentinels(escaped_text, fields)["items"],
        ArrayType(StructType(fields)),
    )
    return F.when(text.rlike(_INEXACT_NUMBER_PREFILTER), F.get(items, 1))


def _field_value(field: StructField, typed: Column, retry: Column) -> Column:
    value = F.coalesce(F.col("_spelt")[field.name], _unwrap_object(typed)[field.name])
    if isinstance(field.dataType, StringType):
        return value
    if field.dataType == ENTRIES:
        value = deduplicate_entry_keys(value)
    # For duplicate keys, Spark falls back to an earlier value if the last one has the wrong type.
    last_value_json = F.concat(
        F.lit("["), _unwrap_object(retry)[field.name], F.lit("]")
    )
    matches_type = F.get(
        F.from_json(last_value_json, ArrayType(field.dataType)), 0
    ).isNotNull()
    return F.when(retry.isNull() | matches_type, value)


def explode_top_level_fields(df: DataFrame, source_col: str = "payload") -> DataFrame:
    """Explode each valid JSON object into one row per distinct ``field``, with its ``json_type``.

    ``"1"`` and ``1`` are identical when parsed as strings, so strings are first prefixed with ``s``.
    """
    prefixed_json = F.regexp_replace(source_col, _STRING_TOKEN, '"s$1')
    json_type = """
        CASE left(coalesce(_value, 'null'), 1)
            WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
            ELSE 'number'
        END AS json_type"""
    other_cols = [name for name in df.columns if name != source_col]
    return (
        df.select(
            *other_cols,
            evaluate_once(F.from_json(prefixed_json, "map<string,string>")).alias(
                "_fields"
            ),
        )
        .withColumn("_names", F.reverse(F.map_keys("_fields")))
        .select(
            *other_cols,
            "_names",
            F.posexplode("_fields").alias("_index", "_name", "_value"),
        )
        .filter("array_position(_names, _name) = size(_names) - _index")
        .selectExpr(*other_cols, "substring(_name, 2) AS field", json_type)
    )


def encode_keyed_json(
    df: DataFrame,
    key: str,
    fields: Sequence[str] | None = None,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Encode rows as topic records: a string ``key``, a compact JSON ``value`` and ``headers``.

    The value contains ``fields`` (by default all non-header columns) in order, omitting nulls.
    """
    fields = fields or [name for name in df.columns if name not in headers]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return df.select(
        F.col(key).cast("string").alias("key"), value.alias("value"), *headers
    )


def decode_records(records: DataFrame, schema: StructType | str) -> DataFrame:
    """Decode `encode_keyed_json` output into the header columns followed by the value's fields."""
    headers = [name for name in records.columns if name not in ("key", "value")]
    parsed = records.select(*headers, F.from_json("value", schema).alias("_row"))
    return parsed.select(*headers, "_row.*")


def collections_to_json(df: DataFrame) -> DataFrame:
    """Serialize every array and map column to a JSON string, for consumers of flat records."""
    return df.withColumns(
        {
            field.name: F.to_json(
                _quote_identifier(field.name), {"ignoreNullFields": "false"}
            )
            for field in df.schema
            if isinstance(field.dataType, ArrayType | MapType)
        }
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
