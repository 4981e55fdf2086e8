"""Column expressions, all JVM-side built-ins.

Times are computed from epoch microseconds so that dates, hours and rendered text are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000
_SEC_US = 1_000_000

TENANT_KEY = "tenantId"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(micros: Column, unit: int) -> Column:
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = _floor_div(F.unix_micros(_col(ts)), _DAY_US)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def utc_floor(ts, seconds) -> Column:
    """Timestamp rounded down to a multiple of ``seconds`` since the epoch (UTC)."""
    unit = seconds * _SEC_US if isinstance(seconds, int) else _col(seconds).cast("long") * _SEC_US
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, unit if isinstance(unit, Column) else F.lit(unit)))


def utc_hour(ts) -> Column:
    """Timestamp truncated to the hour in UTC."""
    return utc_floor(ts, 3600)


def publish_text(ts) -> Column:
    """'YYYY-MM-DD HH:MM:SS.ffffff+00:00', or without the fraction when it is zero."""
    micros = F.unix_micros(_col(ts))
    sod = F.pmod(micros, F.lit(_DAY_US))
    hh = (sod / F.lit(_HOUR_US)).cast("long")
    mm = (F.pmod(sod, F.lit(_HOUR_US)) / F.lit(60 * _SEC_US)).cast("long")
    ss = (F.pmod(sod, F.lit(60 * _SEC_US)) / F.lit(_SEC_US)).cast("long")
    frac = F.pmod(micros, F.lit(_SEC_US))
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    whole = F.format_string("%s %02d:%02d:%02d", day, hh, mm, ss)
    text = F.when(frac == 0, F.concat(whole, F.lit("+00:00"))).otherwise(
        F.concat(whole, F.format_string(".%06d", frac), F.lit("+00:00"))
    )
    return F.when(_col(ts).isNotNull(), text)


def utc_stamp(ts) -> Column:
    """'YYYY-MM-DD_HH-MM-SS' of a timestamp in UTC, as used in batch file labels."""
    micros = F.unix_micros(_col(ts))
    sod = F.pmod(micros, F.lit(_DAY_US))
    hh = (sod / F.lit(_HOUR_US)).cast("long")
    mm = (F.pmod(sod, F.lit(_HOUR_US)) / F.lit(60 * _SEC_US)).cast("long")
    ss = (F.pmod(sod, F.lit(60 * _SEC_US)) / F.lit(_SEC_US)).cast("long")
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    return F.format_string("%s_%02d-%02d-%02d", day, hh, mm, ss)


def parse_publish_text(text) -> Column:
    """Timestamp from text such as '2026-03-02 10:11:12.123456+00:00' (fraction optional)."""
    t = _col(text)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ssXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss.SSSXXX")),
    )


def payload_text(data) -> Column:
    """Payload bytes as strict UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(data).cast("string"))


def attribute(attrs, key: str) -> Column:
    """Value of one attribute, matched exactly; null when absent, null, or the map is null."""
    return _col(attrs).getItem(key)


def has_attribute(attrs, key: str) -> Column:
    """True when the map holds the key (even with a null value); false for a null map."""
    return F.coalesce(F.array_contains(F.map_keys(_col(attrs)), F.lit(key)), F.lit(False))


def attribute_count(attrs) -> Column:
    return F.when(_col(attrs).isNull(), F.lit(0)).otherwise(F.size(_col(attrs)))


def tenant(attrs="attributes") -> Column:
    return attribute(attrs, TENANT_KEY)


def utf8_bytes(s) -> Column:
    """UTF-8 length of a string column, 0 for null."""
    return F.coalesce(F.octet_length(_col(s)), F.lit(0)).cast("long")


def record_size(data, message_id, attrs) -> Column:
    """Bytes a record counts against a batch's memory quota.

    The UTF-8 length of the payload text, the message id and every attribute key and
    value; nulls count zero.
    """
    attr_bytes = F.aggregate(
        F.coalesce(F.map_entries(_col(attrs)), F.array().cast("array<struct<key:string,value:string>>")),
        F.lit(0).cast("long"),
        lambda acc, e: acc + utf8_bytes(e["key"]) + utf8_bytes(e["value"]),
    )
    return utf8_bytes(data) + utf8_bytes(message_id) + attr_bytes


def seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)
