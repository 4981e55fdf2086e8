"""Arrow UDFs over payload columns.

Each takes whole Arrow batches, loops over the values with the helpers of
:mod:`bronzeflow.functions.codec` and returns an Arrow array. Callers pass null for rows
that need no work (Spark evaluates a Python UDF on every row, whatever ``when`` guards
it), so skipped rows cost almost nothing.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeflow.functions import codec

_STR_MAP = pa.map_(pa.string(), pa.string())

_S = T.StringType()
_SMAP = T.MapType(_S, _S, True)
TEXT_ERROR = T.StructType([T.StructField("text", _S), T.StructField("error", _S)])
SHAPE = T.StructType(
    [T.StructField("json_type", _S), T.StructField("members", _SMAP), T.StructField("member_types", _SMAP)]
)
VALUE_STATUS = T.StructType([T.StructField("value", T.LongType()), T.StructField("status", _S)])


def _once(udf):
    """Evaluate the UDF once per row.

    Marked nondeterministic so the optimizer never copies it into a filter above the
    projection that computes it, which would run the Python code twice.
    """
    return udf.asNondeterministic()


def _items(d):
    return None if d is None else list(d.items())


def _unzip_batch(data: pa.Array, limit: int) -> pa.Array:
    texts, errors = [], []
    for raw in data.to_pylist():
        text, error = codec.unzip_json_text(raw, limit)
        texts.append(text)
        errors.append(error)
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.string()), pa.array(errors, pa.string())], names=["text", "error"]
    )


@F.arrow_udf(TEXT_ERROR)
def unzip_payload(data: pa.Array) -> pa.Array:
    """ZIP payload bytes to ``struct<text, error>`` (first member, UTF-8 JSON text)."""
    return _unzip_batch(data, codec.DEFAULT_MAX_MEMBER_BYTES)


unzip_payload = _once(unzip_payload)


def unzip_payload_limited(max_member_bytes: int):
    """:func:`unzip_payload` with a different cap on the unzipped member size."""
    limit = int(max_member_bytes)

    @F.arrow_udf(TEXT_ERROR)
    def unzip_limited(data: pa.Array) -> pa.Array:
        return _unzip_batch(data, limit)

    return _once(unzip_limited)


@F.arrow_udf(T.BinaryType())
def zip_payload(text: pa.Array) -> pa.Array:
    """JSON text to a ZIP archive holding one deflated member, ``data.json``."""
    return pa.array([codec.zip_json_text(t) for t in text.to_pylist()], pa.binary())


zip_payload = _once(zip_payload)


@F.arrow_udf(T.BooleanType())
def is_json_text(text: pa.Array) -> pa.Array:
    """True when the text is exactly one JSON value; null for null text."""
    return pa.array(
        [None if t is None else codec.is_json(t) for t in text.to_pylist()], pa.bool_()
    )


is_json_text = _once(is_json_text)


@F.arrow_udf(_S)
def strict_json(text: pa.Array) -> pa.Array:
    """Payload text restated as JSON that Spark's own reader takes; null when it is not JSON."""
    return pa.array(map(codec.strict_json, text.to_pylist()), pa.string())


strict_json = _once(strict_json)


def typed_payload(text) -> Column:
    """Payload text as a variant, whose members are read by path without Python."""
    return F.try_parse_json(strict_json(text))


@F.arrow_udf(SHAPE)
def json_shape(text: pa.Array) -> pa.Array:
    """Payload text to its JSON type and, for objects, its top-level members and their types."""
    kinds, members, types = [], [], []
    for t in text.to_pylist():
        k, m, ty = codec.json_shape(t)
        kinds.append(k)
        members.append(_items(m))
        types.append(_items(ty))
    return pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(members, _STR_MAP), pa.array(types, _STR_MAP)],
        names=["json_type", "members", "member_types"],
    )


json_shape = _once(json_shape)


@F.arrow_udf(VALUE_STATUS)
def json_int_field(text: pa.Array, field: pa.Array) -> pa.Array:
    """One top-level integral member of a JSON object payload, with a status."""
    values, statuses = [], []
    for t, f in zip(text.to_pylist(), field.to_pylist()):
        v, s = codec.json_int_field(t, f)
        values.append(v)
        statuses.append(s)
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.int64()), pa.array(statuses, pa.string())], names=["value", "status"]
    )


json_int_field = _once(json_int_field)


@F.arrow_udf(TEXT_ERROR)
def literal_payload(literal: pa.Array, decompress: pa.Array) -> pa.Array:
    """A payload stored as a Python literal, restated as JSON text, with an error name."""
    texts, errors = [], []
    for lit, dec in zip(literal.to_pylist(), decompress.to_pylist()):
        t, e = codec.literal_to_payload(lit, dec)
        texts.append(t)
        errors.append(e)
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.string()), pa.array(errors, pa.string())], names=["text", "error"]
    )


literal_payload = _once(literal_payload)


def int_field(text: Column, field: str) -> Column:
    return json_int_field(text, F.lit(field))
