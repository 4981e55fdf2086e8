"""Typed order lines from order messages.

A message fits when it is a JSON object with a text ``order_ref`` and a list ``lines`` of
objects, each with a text ``sku`` and a ``qty`` that is a whole number of 64 bits (``3.0``
counts as 3). Other members are free, and of repeated names the last counts.
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bronzeflow.functions import codec

_LINE = pa.struct([("sku", pa.string()), ("qty", pa.int64())])
_ORDER = pa.struct([("order_ref", pa.string()), ("status", pa.string()), ("lines", pa.list_(_LINE))])


def _quantity(value) -> int:
    if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
        raise ValueError("not a number")
    if not -(2**63) <= value < 2**63 or value != int(value):
        raise ValueError("not a whole number of 64 bits")
    return int(value)


def _text(value) -> str:
    if not isinstance(value, str):
        raise ValueError("not a text")
    return codec.storable(value)


def read_order(text: str | None) -> dict | None:
    """Reference, status and lines of one message; None when it does not fit, or is nested too deep to be held."""
    try:
        order = codec.parse_json(text or "", codec.exact)
        if not isinstance(order, dict) or not isinstance(order["lines"], list):
            return None
        lines = [{"sku": _text(line["sku"]), "qty": _quantity(line["qty"])} for line in order["lines"]]
        status = order.get("status")
        return {
            "order_ref": _text(order["order_ref"]),
            "status": codec.storable(status) if isinstance(status, str) else None,
            "lines": lines,
        }
    except (ValueError, KeyError, TypeError, RecursionError):
        return None


@F.arrow_udf(from_arrow_type(_ORDER))
def _orders(data: pa.Array) -> pa.Array:
    return pa.array(map(read_order, data.to_pylist()), _ORDER)


_orders = _orders.asNondeterministic()  # so that filters on its result do not run it again


def read_orders(messages: DataFrame) -> DataFrame:
    """``messages`` with ``order``, read from ``data``; null where the message does not fit."""
    return messages.withColumn("order", _orders(F.col("data")))


def order_lines(orders: DataFrame) -> DataFrame:
    """One typed row per line of every order that fits, numbered from 1."""
    lines = orders.where("order is not null").select(
        "subscription_id", "message_id", "publish_time", "order.order_ref", "order.status", F.posexplode("order.lines").alias("at", "line")
    )
    place = (F.col("at") + 1).alias("line_no")
    return lines.select("subscription_id", "message_id", place, "publish_time", "order_ref", "status", "line.sku", "line.qty")
