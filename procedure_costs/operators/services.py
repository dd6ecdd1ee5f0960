"""Call external services from Spark tasks.

A service is any user-supplied Python callable. Each task makes its calls sequentially, so the
number of tasks limits the number of concurrent calls.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DescriptionRequest:
    """The payload for one service call: a batch of codes and a prompt requesting their descriptions."""

    batch_no: int
    codes: list[str]
    prompt: str


DescriptionService = Callable[[DescriptionRequest], str]
GeocodingService = Callable[[str], tuple[float, float] | None]


def request_descriptions(
    batches: DataFrame, service: DescriptionService, max_calls: int
) -> DataFrame:
    """Add the service's `response_text` to each batch, or the `error` that the call raised."""

    def call_service(batch: dict) -> dict:
        reply = service(
            DescriptionRequest(
                batch["batch_no"], batch["requested_codes"], batch["prompt"]
            )
        )
        if not isinstance(reply, str):
            raise TypeError(
                f"The service returned {type(reply).__name__} instead of text"
            )
        return {"response_text": _sanitize_utf8(reply)}

    return _call_per_row(batches, call_service, {"response_text": "string"}, max_calls)


def request_coordinates(
    places: DataFrame, service: GeocodingService, max_calls: int
) -> DataFrame:
    """Geocode each `place`, adding `latitude` and `longitude` (null if not found) or the `error` that the call raised."""

    def call_service(row: dict) -> dict:
        return dict(
            zip(("latitude", "longitude"), map(float, service(row["place"]) or ()))
        )

    return _call_per_row(
        places, call_service, {"latitude": "double", "longitude": "double"}, max_calls
    )


def _call_per_row(
    df: DataFrame,
    call_service: Callable[[dict], dict],
    response_schema: dict[str, str],
    max_calls: int,
) -> DataFrame:
    def process_row(row: dict) -> dict:
        try:
            return row | call_service(row)
        except Exception as error:
            return row | {"error": _sanitize_utf8(f"{type(error).__name__}: {error}")}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [process_row(row) for row in batch.to_pylist()], batch.schema
            )

    with_response_cols = df.withColumns(
        {
            name: F.lit(None).cast(type_)
            for name, type_ in (response_schema | {"error": "string"}).items()
        }
    )
    return with_response_cols.repartition(max_calls).mapInArrow(
        process_batches, with_response_cols.schema
    )


def _sanitize_utf8(text: str) -> str:
    """Replace lone surrogates in `text`, which cannot be encoded as UTF-8."""
    return text.encode(errors="replace").decode()
