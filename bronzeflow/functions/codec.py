"""Per-value helpers for ZIP, JSON and Python-literal payloads.

These are the small pieces of per-row logic Spark has no built-in for. They are called
by the Arrow UDFs in :mod:`bronzeflow.functions.udfs` on whole Arrow batches inside
executor tasks; Spark partitions and schedules the work.
"""

from __future__ import annotations

import ast
import io
import json
import re
import sys
import zipfile
from decimal import Decimal, InvalidOperation
from math import isfinite

# Largest unzipped payload member accepted; larger ones are dead-lettered as too_large.
DEFAULT_MAX_MEMBER_BYTES = 16 * 1024 * 1024

# Name and fixed timestamp of the single member of an archive we write, so equal
# payloads always give equal bytes.
MEMBER_NAME = "data.json"
MEMBER_TIME = (1980, 1, 1, 0, 0, 0)

# Decode errors, in the order the checks run.
BAD_ZIP = "bad_zip"
TOO_LARGE = "too_large"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
BAD_LITERAL = "bad_literal"

_INT64_MIN = -(2**63)
_INT64_MAX = 2**63 - 1


def parse_json(text: str, parse_float=None):
    """Parse one JSON value.

    Surrounding white space, repeated member names (the last wins) and the tokens NaN,
    Infinity and -Infinity are accepted; empty text and a byte-order mark are not. Numbers
    may have any number of digits. Raises ValueError when ``text`` is not exactly one JSON
    value, and RecursionError when a valid one is nested too deep to be held.
    """
    sys.set_int_max_str_digits(0)
    try:
        return json.loads(text, parse_float=parse_float)
    except RecursionError:
        check_nesting(text)
        raise


_TOKEN = re.compile(r'[ \t\n\r]*(?:([\[\]{},:])|("(?:[^"\\\x00-\x1f]|\\.)*+")|([^\s\[\]{},:"]+))')


def check_nesting(text: str) -> str:
    """Check JSON text of any depth, one token at a time; its type, ``array`` or ``object``.

    Raises ValueError when ``text`` is not exactly one JSON value.
    """
    opened: list[str] = []
    wanted, at, end = "value", 0, len(text.rstrip(" \t\n\r"))
    while at < end:
        token = _TOKEN.match(text, at)
        if not token or wanted == "end":
            raise ValueError(f"unexpected text at {at}")
        at = token.end()
        mark, string, other = token.groups()
        if mark in ("[", "{") and wanted in ("value", "value or ]"):
            opened.append(mark)
            wanted = "value or ]" if mark == "[" else "name or }"
            continue
        if string and wanted in ("name", "name or }"):
            json.loads(string)
            wanted = ":"
            continue
        if mark == ":" and wanted == ":":
            wanted = "value"
            continue
        if mark == "," and wanted == "more":
            wanted = "value" if opened[-1] == "[" else "name"
            continue
        if mark in ("]", "}"):
            if wanted not in ("more", f"value or {mark}", f"name or {mark}") or opened.pop() + mark not in ("[]", "{}"):
                raise ValueError(f"unexpected {mark} at {at}")
        elif (string or other) and wanted in ("value", "value or ]"):
            json.loads(string or other)
        else:
            raise ValueError(f"unexpected text at {at}")
        wanted = "more" if opened else "end"
    if wanted != "end":
        raise ValueError("text ends too soon")
    return "array" if text.lstrip()[0] == "[" else "object"


def is_json(text: str) -> bool:
    try:
        parse_json(text)
    except ValueError:
        return False
    except RecursionError:
        return True
    return True


def unzip_json_text(data: bytes | None, max_member_bytes: int = DEFAULT_MAX_MEMBER_BYTES):
    """Unzip a payload: ``(text, error)``.

    Only the first member of the archive's directory counts, whatever its name. Empty
    bytes and an archive without members stand for an empty list, ``[]``.
    """
    if data is None:
        return None, None
    if len(data) == 0:
        return "[]", None
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            members = archive.infolist()
            if not members:
                return "[]", None
            first = members[0]
            stated, first.file_size = first.file_size, max_member_bytes + 2  # read on past a false size
            if stated > max_member_bytes:
                return None, TOO_LARGE
            with archive.open(first) as member:
                raw = member.read(max_member_bytes + 1)
    except Exception:  # a damaged archive raises whatever its compression method does
        return None, BAD_ZIP
    if len(raw) > max_member_bytes:
        return None, TOO_LARGE
    if len(raw) != stated:
        return None, BAD_ZIP
    return _json_text(raw)


def _json_text(raw: bytes):
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, BAD_UTF8
    if not is_json(text):
        return None, BAD_JSON
    return text, None


def zip_json_text(text: str | None) -> bytes | None:
    """Pack JSON text into a ZIP archive holding one deflated member, ``data.json``."""
    if text is None:
        return None
    info = zipfile.ZipInfo(MEMBER_NAME, date_time=MEMBER_TIME)
    info.compress_type = zipfile.ZIP_DEFLATED
    info.external_attr = 0o644 << 16
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, mode="w") as archive:
        archive.writestr(info, text.encode("utf-8"))
    return buf.getvalue()


def json_type_name(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def storable(text: str) -> str:
    """``text`` with half surrogate pairs, which UTF-8 cannot hold, as replacement characters."""
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)


def member_text(value) -> str | None:
    """A member as map text: strings as they are, null as null, others as JSON text."""
    if value is None:
        return None
    if isinstance(value, str):
        return storable(value)
    return storable(json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def json_shape(text: str | None):
    """``(json_type, members, member_types)`` of a payload text.

    ``json_type`` is null for null text and ``invalid`` when the text is not one JSON
    value. ``members`` and ``member_types`` map each top-level member of an object to
    its text and JSON type; both are null for anything but an object, and for an object
    nested too deep to be held.
    """
    if text is None:
        return None, None, None
    try:
        value = parse_json(text)
    except ValueError:
        return "invalid", None, None
    except RecursionError:
        return check_nesting(text), None, None
    kind = json_type_name(value)
    if kind != "object":
        return kind, None, None
    members = {storable(k): member_text(v) for k, v in value.items()}
    types = {storable(k): json_type_name(v) for k, v in value.items()}
    return kind, members, types


def exact(number: str) -> Decimal:
    """A number with a fraction or exponent, exactly; beyond Decimal's range only its size matters."""
    try:
        return Decimal(number)
    except InvalidOperation:
        return Decimal("0.5") if "-" in number.lower().partition("e")[2] else Decimal("1e99")


# Levels of a payload that are kept as typed values; Spark's JSON reader ends at 1000.
TYPED_LEVELS = 500


def _strict(value, levels: int = TYPED_LEVELS):
    """``value`` without floats that JSON cannot hold and without what lies too deep, null in their place."""
    if isinstance(value, float) and not isfinite(value):
        return None
    if isinstance(value, (dict, list)) and levels == 0:
        return None
    if isinstance(value, dict):
        return {name: _strict(member, levels - 1) for name, member in value.items()}
    if isinstance(value, list):
        return [_strict(member, levels - 1) for member in value]
    return value


def strict_json(text: str | None) -> str | None:
    """A payload restated as JSON that every reader takes, with each name once; None when it is not JSON.

    NaN, infinities and members nested deeper than :data:`TYPED_LEVELS` become null.
    """
    if text is None:
        return None
    try:
        value = parse_json(text)
    except (ValueError, RecursionError):
        return None
    shallow = text.count("[") + text.count("{") <= TYPED_LEVELS
    try:
        restated = json.dumps(value if shallow else _strict(value), ensure_ascii=False, allow_nan=False)
    except ValueError:  # a float that is no number
        restated = json.dumps(_strict(value), ensure_ascii=False)
    return storable(restated)


def json_int_field(text: str | None, field: str):
    """``(value, status)`` of one top-level integral member of a JSON object payload."""
    if text is None:
        return None, "no_data"
    try:
        value = parse_json(text, exact)
    except ValueError:
        return None, "not_object"
    except RecursionError:
        return None, "other" if check_nesting(text) == "object" else "not_object"
    if not isinstance(value, dict):
        return None, "not_object"
    if field not in value:
        return None, "absent"
    v = value[field]
    if v is None:
        return None, "null"
    if isinstance(v, str):
        return None, "string"
    if isinstance(v, float):  # only NaN and the infinities are
        return None, "nan"
    if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
        return None, "other"
    if not _INT64_MIN <= v <= _INT64_MAX:
        return None, "out_of_range" if isinstance(v, int) or v == v.to_integral_value() else "fraction"
    return (int(v), "ok") if v == int(v) else (None, "fraction")


class _Floats(ast.NodeTransformer):
    """The names ``nan`` and ``inf``, as which Python prints such floats, read as values."""

    def visit_Name(self, node: ast.Name) -> ast.expr:
        return ast.copy_location(ast.Constant(float(node.id)), node) if node.id in ("nan", "inf") else node


def literal_to_payload(
    literal: str | None,
    decompress: bool | None,
    max_member_bytes: int = DEFAULT_MAX_MEMBER_BYTES,
):
    """Restate a payload stored as a Python literal as JSON text: ``(text, error)``.

    A bytes literal holds the original payload bytes: unzipped for a subscription that
    decompresses, else read as UTF-8. Any other literal becomes its JSON value.
    """
    if literal is None:
        return None, None
    try:
        value = ast.literal_eval(_Floats().visit(ast.parse(literal.strip(" \t"), mode="eval")))
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None, BAD_LITERAL
    if isinstance(value, (bytes, bytearray)):
        if decompress:
            return unzip_json_text(bytes(value), max_member_bytes)
        try:
            return bytes(value).decode("utf-8"), None
        except UnicodeDecodeError:
            return None, BAD_UTF8
    try:
        return storable(json.dumps(value, ensure_ascii=False, separators=(",", ":"))), None
    except (TypeError, ValueError, RecursionError):
        return None, BAD_LITERAL
