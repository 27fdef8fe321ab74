"""Parse raw responses from the market data service into typed rows.

Parsing and record extraction are separate steps, so a load can parse once and reuse the result
for both its records and its failure report. All transformations are row-wise and support streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from basisbook.functions.amounts import AMOUNT_TYPE
from basisbook.functions.json import (
    finite_or_null,
    build_parse_number_sql,
    with_parsed_json,
)
from basisbook.functions.times import (
    to_calendar_date,
    from_epoch_millis,
    parse_timestamp,
)
from basisbook.sources.tables import COIN_LIST, TIMESTAMP, MARKET_SNAPSHOT, STRING

# Sort order for deduplication: the last record for each key is kept.
DELIVERY_ORDER = ("fetched_at", "response_id", "position")

CATALOG_FEED = "catalog"
MARKET_FEED = "market"
CHART_FEED = "chart"

BAD_STATUS = "bad_status"
BAD_PAYLOAD = "bad_payload"

HTTP_OK = 200
HTTP_THROTTLED = 429

_CHART_SERIES = ("prices", "market_caps", "total_volumes")


def parse_catalog(responses: DataFrame) -> DataFrame:
    """Parse catalog pages; see `parse_responses`."""
    return parse_responses(responses, ArrayType(COIN_LIST.schema))


def parse_market(
    responses: DataFrame, fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Parse market responses, keeping all snapshot fields or only `fields`; see `parse_responses`."""
    record_fields = [
        StructField(name, _wire_type(name))
        for name in fields or MARKET_SNAPSHOT.columns
    ]
    return parse_responses(responses, ArrayType(StructType(record_fields)))


def parse_charts(
    responses: DataFrame, number_type: DataType = AMOUNT_TYPE
) -> DataFrame:
    """Parse price charts; see `parse_responses`."""
    series_type = ArrayType(ArrayType(number_type))
    chart_schema = StructType(
        [StructField(name, series_type) for name in _CHART_SERIES]
    )
    return parse_responses(responses, chart_schema)


def check_charts(responses: DataFrame) -> DataFrame:
    """Validate chart responses without parsing data points; use when only `failure` is needed."""
    return parse_responses(responses, StructType())


def parse_responses(responses: DataFrame, schema: ArrayType | StructType) -> DataFrame:
    """Replace each response's `payload` with its parsed `body`.

    Invalid responses get a null body and a `failure` of 'bad_status' or 'bad_payload'.
    """
    is_http_ok = col("http_status").eqNullSafe(HTTP_OK)
    parsed = with_parsed_json(
        responses, "body", when(is_http_ok, col("payload")), schema
    )
    failure_reason = when(~is_http_ok, BAD_STATUS).when(
        col("body").isNull(), BAD_PAYLOAD
    )
    return parsed.withColumn("failure", failure_reason).drop("payload")


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode each body into one row per element, with its fields and 1-based `position`."""
    metadata_columns = [
        name for name in ("response_id", "fetched_at") if name in parsed.columns
    ]
    exploded = parsed.select(
        *metadata_columns, posexplode("body").alias("offset", "record")
    )
    return exploded.select(
        *metadata_columns, (col("offset") + 1).alias("position"), "record.*"
    )


def cast_market_records(
    records: DataFrame, amount_type: DataType = AMOUNT_TYPE
) -> DataFrame:
    """Cast market records from `explode_records` to the snapshot's column types.

    Missing or unparseable numbers default to 0, except for the rank, which stays null. `roi` is
    also null when the record has no ROI object. Missing or malformed timestamps become null.
    """
    column_types = {
        name: MARKET_SNAPSHOT.columns.get(name, STRING) for name in records.columns
    }
    select_exprs = [
        f"{_market_field_sql(name, amount_type if dtype == AMOUNT_TYPE else dtype)} AS {name}"
        for name, dtype in column_types.items()
    ]
    timestamp_exprs = {
        name: parse_timestamp(name)
        for name, dtype in column_types.items()
        if dtype == TIMESTAMP
    }
    return records.selectExpr(*select_exprs).withColumns(timestamp_exprs)


def explode_chart_points(parsed: DataFrame) -> DataFrame:
    """Explode each parsed chart into one row per price point.

    Market cap and volume are aligned with prices by array index, regardless of their timestamps,
    and are null where their arrays are shorter than the price array.
    """
    number_type = (
        parsed.schema["body"].dataType["prices"].dataType.elementType.elementType
    )
    price_count = array_size("body.prices")
    aligned_series = [
        coalesce(F.slice(f"body.{name}", 1, price_count), array()).alias(name)
        for name in _CHART_SERIES
    ]
    points = parsed.select(
        "response_id",
        "id",
        "fetched_at",
        posexplode(arrays_zip(*aligned_series)).alias("offset", "point"),
    )

    def extract_value(series: str) -> Column:
        return finite_or_null(get(f"point.{series}", 1), number_type)

    return points.select(
        "response_id",
        (col("offset") + 1).alias("position"),
        "id",
        "fetched_at",
        from_epoch_millis(get("point.prices", 0)).alias("point_time"),
        extract_value("prices").alias("price"),
        extract_value("market_caps").alias("market_cap"),
        extract_value("total_volumes").alias("total_volume"),
    ).withColumn("date", to_calendar_date("point_time"))


def _wire_type(name: str) -> DataType:
    """Return a permissive type that accepts any raw value of the given market field."""
    if name == "roi" or MARKET_SNAPSHOT.columns[name] == AMOUNT_TYPE:
        # Parsing an unquoted number as a string would convert it via a double and lose precision.
        return VariantType()
    return STRING


def _market_field_sql(name: str, dtype: DataType) -> str:
    if dtype in (STRING, TIMESTAMP):
        return name
    if name == "market_cap_rank":
        return build_parse_number_sql(name, dtype)
    if name == "roi":
        roi = "try_cast(roi AS STRUCT<percentage: STRING>)"
        return f"nvl2({roi}, coalesce({build_parse_number_sql(f'{roi}.percentage', dtype)}, 0), NULL)"
    return f"coalesce({build_parse_number_sql(name, dtype)}, 0)"
