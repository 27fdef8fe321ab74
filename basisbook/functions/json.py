"""JSON document and number parsing with strict syntax validation and lenient type handling."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from basisbook.functions.amounts import AMOUNT_TYPE

_END_MARKER = uuid.uuid4().hex
_CORRUPT_RECORD_COLUMN = "_misfit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def with_parsed_json(
    df: DataFrame, col_name: str, text: Column, schema: ArrayType | StructType
) -> DataFrame:
    """Parse `text` as JSON using `schema` and add the result as `col_name`.

    The result is null unless the entire text is a single well-formed JSON value of the schema's
    top-level type (array or object). Nested values of the wrong type become null without affecting
    the rest of the document.
    """
    start_pattern = r"\[" if isinstance(schema, ArrayType) else r"\{"
    # Spark stops parsing after the first value, so wrap the text in an array with a random sentinel.
    # If the text is truncated or has trailing content, the sentinel will not be the second element.
    wrapped = concat(lit("["), text, lit(f',"{_END_MARKER}"]'))
    trailing_values = F.slice(
        from_json(wrapped, ArrayType(StringType()), _STRICT_JSON_OPTIONS), 2, 2
    )
    is_single_value = trailing_values == array(lit(_END_MARKER))
    valid_json = when(text.rlike(rf"\A\s*{start_pattern}") & is_single_value, text)
    df = _with_column_evaluated_once(
        df, col_name, _parse_json_values(valid_json, schema)
    )

    # from_json rejects an array if any element has the wrong type; VARIANT is slower but tolerates it.
    fallback = try_variant_get(try_parse_json(text), "$", schema.simpleString())
    parsed = col(col_name)
    document = when(
        parsed[_CORRUPT_RECORD_COLUMN].isNull(), parsed["values"][0]
    ).otherwise(fallback)
    return _with_column_evaluated_once(df, col_name, document)


def build_parse_number_sql(value_sql: str, number_type: DataType) -> str:
    """Build a SQL expression that parses a quoted or unquoted JSON number.

    Invalid, non-finite and out-of-range values become null. Integral types are rounded half away
    from zero. Returns a SQL string because a feed has dozens of numeric fields, and building them
    all as Columns takes seconds of JVM calls.
    """
    string_sql = f"CAST({value_sql} AS STRING)"
    type_name = number_type.simpleString()
    if isinstance(number_type, IntegralType):
        return f"try_cast(round(try_cast({string_sql} AS {AMOUNT_TYPE.simpleString()})) AS {type_name})"
    number_sql = f"try_cast({string_sql} AS {type_name})"
    if isinstance(number_type, DoubleType):
        # A cast to double also accepts NaN, infinities, and Java literals such as 1d and 0x1p3.
        return f"if(abs({number_sql}) < double('inf') AND {string_sql} NOT RLIKE '[dDfFxX]', {number_sql}, NULL)"
    return number_sql


def finite_or_null(number: Column, number_type: DataType) -> Column:
    """Replace NaN and infinite doubles with null, leaving other types unchanged."""
    if isinstance(number_type, DoubleType):
        return when(F.abs(number) < float("inf"), number)
    return number


def _parse_json_values(values: Column, element_type: DataType) -> Column:
    """Parse comma-separated JSON values into a struct with a `values` array.

    If any value fails to parse, the corrupt record field holds the raw text.
    """
    schema = (
        StructType()
        .add("values", ArrayType(element_type))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    return from_json(
        concat(lit('{"values":['), values, lit("]}")), schema, _STRICT_JSON_OPTIONS
    )


def _with_column_evaluated_once(
    df: DataFrame, col_name: str, value: Column
) -> DataFrame:
    """Add a column via a generator so Spark cannot inline and re-evaluate it at each reference."""
    return df.withColumn(col_name, explode(array(value)))
