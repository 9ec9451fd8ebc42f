"""Null-safe record comparison. Null equals only null, NaN equals NaN and strings must match exactly."""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def differing_fields(left: str, right: str, field_names: Iterable[str]) -> Column:
    """Return the sorted names of the fields that differ between two struct columns."""
    diff_exprs = [
        F.when(~F.equal_null(f"{left}.{name}", f"{right}.{name}"), name)
        for name in sorted(field_names)
    ]
    return F.array_compact(F.array(*diff_exprs))


def fingerprint(schema: StructType) -> Column:
    """Return a 64-bit hash of the columns in `schema`, so that a comparison shuffles 8 bytes per row.

    Equal rows always have the same hash. Two different rows collide with probability 2**-64, which is
    acceptable for audits; jobs that discard rows compare the actual values.
    """
    return F.xxhash64(*_digest_inputs(schema, ""))


def _digest_inputs(schema: StructType, prefix: str) -> Iterator[Column]:
    """Yield each value with a null indicator: Spark's hash skips nulls, so (null, a) and (a, null) would collide."""
    for field in schema:
        value = F.col(prefix + field.name)
        yield F.isnull(value)
        if isinstance(field.dataType, StructType):
            yield from _digest_inputs(field.dataType, f"{prefix}{field.name}.")
        else:
            yield value
