import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.functions import avro

V1 = avro.parse_schema('{"type":"record","name":"R","namespace":"a.v1","fields":['
                       '{"name":"id","type":"int"},{"name":"temperature","type":"int"}]}')
V2 = avro.parse_schema('{"type":"record","name":"R","namespace":"a.v2","fields":['
                       '{"name":"id","type":"int"},{"name":"temperature","type":"int"},'
                       '{"name":"humidity","type":["null","int"],"default":null}]}')
V2_REQUIRED = avro.parse_schema('{"type":"record","name":"R","namespace":"a.v2","fields":['
                                '{"name":"id","type":"int"},{"name":"temperature","type":"int"},'
                                '{"name":"humidity","type":"int"}]}')
SENSOR = avro.parse_schema('{"type":"record","name":"S","fields":[{"name":"sensor_id","type":"string"},'
                           '{"name":"timestamp","type":{"type":"long","logicalType":"timestamp-millis"}},'
                           '{"name":"t","type":"float"},{"name":"h","type":"double"}]}')


def test_known_byte_vectors():
    assert avro.encode_body((10, 23), V1) == bytes.fromhex("142e")
    assert avro.encode_body((1, -5), V1) == bytes.fromhex("0209")
    assert avro.encode_body((3, 20, 79), V2) == bytes.fromhex("0628029e01")
    assert avro.encode_body((10, 23, None), V2) == bytes.fromhex("142e00")
    assert avro.tag(1, b"") == bytes.fromhex("0000000001")


def test_decode_rejects_numbers_beyond_their_type():
    # A body made up for this test: its id needs 35 bits.
    wide = avro.encode_body((1 << 34, 23), V1)
    with pytest.raises(avro.DecodeError):
        avro.decode_body(wide, V1)
    assert avro.decode_body(avro.encode_body((-(1 << 31), (1 << 31) - 1), V1), V1) == (-(1 << 31), (1 << 31) - 1)


def test_decode_rejects_short_and_trailing_bodies():
    # Truncated and padded bodies, made up for this test.
    for bad in (b"", bytes.fromhex("14"), bytes.fromhex("142e00"), bytes.fromhex("1480"), bytes.fromhex("142e05")):
        try:
            avro.decode_body(bad, V1 if bad != bytes.fromhex("142e05") else V2)
        except avro.DecodeError:
            continue
        raise AssertionError(bad)


@settings(max_examples=200, deadline=None)
@given(st.integers(-(2 ** 31), 2 ** 31 - 1), st.integers(-(2 ** 31), 2 ** 31 - 1),
       st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1)))
def test_decode_inverts_encode(a, b, c):
    assert avro.decode_body(avro.encode_body((a, b, c), V2), V2) == (a, b, c)


@settings(max_examples=200, deadline=None)
@given(st.text(), st.integers(-(2 ** 63), 2 ** 63 - 1), st.floats(width=32), st.floats())
def test_mixed_types_round_trip(s, ts, f, d):
    got = avro.decode_body(avro.encode_body((s, ts, f, d), SENSOR), SENSOR)
    assert got[:2] == (s, ts)
    for x, y in zip(got[2:], (f, d)):
        assert (math.isnan(x) and math.isnan(y)) or x == y


def test_resolution_rules():
    assert avro.resolution_error(V1, V2) is None
    assert avro.resolution_error(V1, V2_REQUIRED) == "READER_FIELD_MISSING_DEFAULT_VALUE:humidity"
    assert avro.resolution_error(V2, V2_REQUIRED) == "TYPE_MISMATCH:humidity"
    assert avro.resolution_error(V2, V1) is None
