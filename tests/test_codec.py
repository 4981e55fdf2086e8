"""Payload decoding rules, value by value."""

import io
import zipfile

import pytest
from bronzeflow.functions import codec
from tests.tables import zipped


def test_unzip_rules():
    assert codec.unzip_json_text(None) == (None, None)
    assert codec.unzip_json_text(b"") == ("[]", None)
    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    assert codec.unzip_json_text(empty.getvalue()) == ("[]", None)
    assert codec.unzip_json_text(b"garbage") == (None, "bad_zip")
    assert codec.unzip_json_text(zipped('{"a": 1}', name="any-name.txt")) == ('{"a": 1}', None)
    assert codec.unzip_json_text(zipped("x" * 100), max_member_bytes=10) == (None, "too_large")
    assert codec.unzip_json_text(zipped("﻿{}")) == (None, "bad_json")  # byte-order mark
    assert codec.unzip_json_text(zipped("")) == (None, "bad_json")
    assert codec.unzip_json_text(zipped(" NaN ")) == (" NaN ", None)
    for text in ["{}", "[]", "0", '""', "false", "null", '{"a": 1, "a": 2}']:
        assert codec.unzip_json_text(zipped(text)) == (text, None)


def test_bad_utf8_member():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("data.json", b"\xff\xfe")
    assert codec.unzip_json_text(buf.getvalue()) == (None, "bad_utf8")


def test_zip_round_trip_is_stable():
    a = codec.zip_json_text('{"k": 1}')
    assert a == codec.zip_json_text('{"k": 1}')  # fixed member time: equal input, equal bytes
    assert codec.unzip_json_text(a) == ('{"k": 1}', None)


def test_int_field_statuses():
    cases = {
        None: (None, "no_data"),
        "{nope": (None, "not_object"),
        "[1]": (None, "not_object"),
        "{}": (None, "absent"),
        '{"k": null}': (None, "null"),
        '{"k": "3"}': (None, "string"),
        '{"k": NaN}': (None, "nan"),
        '{"k": 1.5}': (None, "fraction"),
        '{"k": 3.0}': (3, "ok"),
        '{"k": 9223372036854775808}': (None, "out_of_range"),
        '{"k": true}': (None, "other"),
        '{"k": 1, "k": -7}': (-7, "ok"),
    }
    for text, want in cases.items():
        assert codec.json_int_field(text, "k") == want, text


def _archives():
    """Archives of many shapes; payload texts are made up for the test."""
    texts = ['{"k": 1}', '[1, 2, 3]', '{"a": "é", "b": null}', "{nope", "", '"' + "x" * 300 + '"']
    out = []
    for i, text in enumerate(texts):
        for method in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
            buf = io.BytesIO()
            with zipfile.ZipFile(buf, "w", method) as zf:
                zf.writestr("data.json", text.encode("utf-8"))
            out.append(buf.getvalue())
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            zf.comment = b"archive comment"
            info = zipfile.ZipInfo("naïve.json")
            info.extra = b"\x99\x99\x02\x00ab"
            zf.writestr(info, text.encode("utf-8"))
            zf.writestr("second.json", b"{}")
        out.append(buf.getvalue())
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED, allowZip64=True) as zf:
            with zf.open("big.json", "w", force_zip64=True) as member:
                member.write(text.encode("utf-8"))
        out.append(buf.getvalue())
    out.append(codec.zip_json_text('{"k": 2}'))
    return out


def _archive(method, member=b'{"k": 1}'):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as archive:
        archive.writestr("data.json", member)
    return bytearray(out.getvalue())


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA])
def test_damaged_archives_are_named_never_raised(method):
    # Archives damaged on purpose, one byte at a time.
    whole = _archive(method)
    assert codec.unzip_json_text(bytes(whole)) == ('{"k": 1}', None)
    for at in range(len(whole)):
        damaged = whole[:at] + bytes([whole[at] ^ 0x55]) + whole[at + 1 :]
        text, error = codec.unzip_json_text(bytes(damaged))
        assert error in (None, "bad_zip", "too_large", "bad_utf8", "bad_json"), at


def test_a_false_size_does_not_hide_a_large_member():
    # The directory states 10 bytes for a member that inflates to 50 million.
    archive = _archive(zipfile.ZIP_DEFLATED, b" " * 50_000_000)
    at = archive.rindex(b"PK\x01\x02") + 24
    archive[at : at + 4] = (10).to_bytes(4, "little")
    assert codec.unzip_json_text(bytes(archive)) == (None, "too_large")


def test_long_numbers_deep_nesting_and_half_surrogate_pairs():
    assert codec.is_json("1" * 5_000)
    deep = "[" * 20_000 + "]" * 20_000
    assert codec.is_json(deep) and not codec.is_json(deep[:-1]) and not codec.is_json(deep + "]")
    assert codec.json_shape(r'{"\ud800": "a\udc00"}') == ("object", {"\ufffd": "a\ufffd"}, {"\ufffd": "string"})


@pytest.mark.parametrize(
    "number, want",
    [
        ("9007199254740993.0", (9007199254740993, "ok")),
        ("9223372036854775807.0", (9223372036854775807, "ok")),
        ("1e400", (None, "out_of_range")),
        ("1.00000000000000000001", (None, "fraction")),
        ("7" * 5_001, (None, "out_of_range")),
        ("NaN", (None, "nan")),
    ],
)
def test_integral_numbers_are_read_exactly(number, want):
    assert codec.json_int_field('{"k": %s}' % number, "k") == want


def test_floats_without_a_literal_are_restated():
    assert codec.literal_to_payload("{'k': nan, 'j': [-inf]}", False) == ('{"k":NaN,"j":[-Infinity]}', None)
