"""Column expressions over the event envelope and its parameter bag.

``event_params`` is an array of ``struct<key, value struct<string_value, int_value,
double_value>>``. A parameter is read from the **first** entry whose key matches exactly; a
value sent in another slot reads as NULL. Lookups use higher-order functions on the array, so
no explode and regroup is needed. Higher-order functions sit outside whole-stage codegen, so
operators extract each key once into a column and reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

BAG = "event_params"


def entry(key: str, bag: str = BAG) -> Column:
    """First parameter entry with exactly this key, NULL when there is none."""
    return F.get(F.filter(F.col(bag), lambda p: p["key"] == F.lit(key)), 0)


def s(key: str, bag: str = BAG) -> Column:
    """String slot of the first entry with this key."""
    return entry(key, bag)["value"]["string_value"]


def i(key: str, bag: str = BAG) -> Column:
    """Integer slot of the first entry with this key."""
    return entry(key, bag)["value"]["int_value"]


def d(key: str, bag: str = BAG) -> Column:
    """Double slot of the first entry with this key."""
    return entry(key, bag)["value"]["double_value"]


def has_key(key: str, bag: str = BAG) -> Column:
    """True when any entry carries this key (NULL bags give false)."""
    return F.coalesce(F.exists(F.col(bag), lambda p: p["key"] == F.lit(key)), F.lit(False))


def present(key: str, bag: str = BAG) -> Column:
    """A key is present when its first entry holds a non-empty string, or any int or double.

    ``0``, ``'false'``, whitespace and NaN all count as present.
    """
    value = entry(key, bag)["value"]
    return F.coalesce(
        (value["string_value"].isNotNull() & (value["string_value"] != F.lit("")))
        | value["int_value"].isNotNull()
        | value["double_value"].isNotNull(),
        F.lit(False),
    )


def blank(col: Column) -> Column:
    """NULL or the empty string."""
    return col.isNull() | (col == F.lit(""))


def not_blank(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))


def app_version() -> Column:
    """``app_info.version``; NULL when the struct is NULL."""
    return F.col("app_info")["version"]


def event_ts() -> Column:
    """The event instant from epoch microseconds."""
    return F.timestamp_micros(F.col("event_timestamp"))


def micros(ts: Column) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(ts.cast("timestamp"))


# Text as bytes, which a variant keeps as they are.
_RAW_BAG = "array<struct<key: binary, value: struct<string_value: binary, int_value: bigint, double_value: double>>>"


def packed_bag() -> Column:
    """The whole parameter bag as a variant: about half the bytes in a shuffle. ``unpacked_bag`` gives it back unchanged."""
    return F.to_variant_object(F.col("event_params").cast(_RAW_BAG))


def unpacked_bag(kind: DataType) -> Column:
    """The bag of type ``kind`` that ``packed_bag`` packed into ``event_params``."""
    return F.col("event_params").cast(_RAW_BAG).cast(kind)
