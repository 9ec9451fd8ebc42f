"""Parse stored paginated API responses into wire-format records.

A response is valid if it has status 200 and its body is one complete JSON array. A truncated body
is discarded entirely, including any records before the truncation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from afterimage.functions.times import lookback_start
from afterimage.functions.wire import parse_json, parse_scalar, sent_text
from afterimage.operators.changes import first_per_group
from afterimage.operators.decode import decode_json, evaluate_once, spread
from afterimage.schemas import BUSINESS_COLUMNS, TEXT, TIME, WIRE_RECORD

_HTTP_OK = 200


def extract_page_objects(responses: DataFrame) -> DataFrame:
    """Extract the JSON `payload` and array `position` of every object in each page's latest valid response."""
    parsed = evaluate_once(
        spread(responses, "page_no"), {"items": _parse_response_items()}
    )
    latest_responses = first_per_group(
        parsed.filter(F.isnotnull("items")), ["page_no"], [F.desc("response_no")]
    )
    items = latest_responses.select(
        "page_no", F.posexplode("items").alias("position", "item")
    )
    objects = items.filter(F.col("item").startswith("{"))
    return objects.select(
        "page_no", "position", sent_text(F.col("item")).alias("payload")
    )


def extract_page_records(
    responses: DataFrame, run_date: date, lookback_days: int
) -> DataFrame:
    """Extract raw records updated within the lookback window from each page's latest valid response.

    `position` is the record's index within its page. Records repeated across pages are not
    deduplicated.
    """
    raw_records = decode_json(
        extract_page_objects(responses), "payload", WIRE_RECORD, sent_as_text=()
    )
    recent = raw_records.filter(
        parse_scalar(F.col("updated_on"), TIME)
        >= lookback_start(run_date, lookback_days)
    )
    return recent.select("page_no", "position", *BUSINESS_COLUMNS)


def find_failed_pages(responses: DataFrame) -> DataFrame:
    """Return requested pages with no valid response, with the attempt count and last attempt's time and status."""
    validated = spread(responses, "page_no").withColumn(
        "good", _parse_response_items().isNotNull()
    )
    page_stats = validated.groupBy("page_no").agg(
        F.bool_or("good").alias("answered"),
        F.count("*").alias("tries"),
        F.max("fetched_at").alias("last_tried_at"),
        F.max_by("http_status", "response_no").alias("last_status"),
    )
    return page_stats.filter(~F.col("answered")).drop("answered")


def _parse_response_items() -> Column:
    """Parse the response body into an array of items, or null if the response is invalid."""
    return F.when(
        F.col("http_status") == _HTTP_OK, parse_json(F.col("body"), ArrayType(TEXT))
    )
