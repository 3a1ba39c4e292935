"""Flat Avro records: schema parsing, binary codec and schema resolution.

The registry holds flat records whose fields are primitives, logical types on
primitives, or a union of null and one primitive.  That is all this module
handles; it is the per-value helper behind the Spark jobs in
:mod:`tidepool.plans.telemetry` and :mod:`tidepool.plans.contracts`.

Binary form (Avro 1.x specification): ``int``/``long`` are zig-zag varints,
``float``/``double`` little-endian IEEE-754, ``string``/``bytes`` a long length
then the bytes, ``boolean`` one byte, a union a long branch index then the
value.  A schema-tagged value prefixes the body with byte 0 and the schema id
as 4 big-endian bytes.
"""

from __future__ import annotations

import json
import math
import struct
from dataclasses import dataclass

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
MAGIC = b"\x00"


@dataclass(frozen=True)
class FieldType:
    """A field type: a list of branches (one unless it is a union)."""

    branches: tuple[tuple[str, str | None], ...]  # (primitive, logicalType)

    @property
    def nullable(self) -> bool:
        return any(b == "null" for b, _ in self.branches)

    @property
    def value_branch(self) -> tuple[str, str | None]:
        for branch in self.branches:
            if branch[0] != "null":
                return branch
        return ("null", None)


@dataclass(frozen=True)
class Field:
    name: str
    type: FieldType
    has_default: bool
    default: object = None


@dataclass(frozen=True)
class RecordSchema:
    name: str
    namespace: str | None
    fields: tuple[Field, ...]

    def field(self, name: str) -> Field | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None


def _branch(t) -> tuple[str, str | None]:
    if isinstance(t, str):
        if t not in PRIMITIVES:
            raise ValueError(f"unsupported type {t!r}")
        return (t, None)
    if isinstance(t, dict) and t.get("type") in PRIMITIVES:
        return (t["type"], t.get("logicalType"))
    raise ValueError(f"unsupported type {t!r}")


def parse_schema(schema_json: str) -> RecordSchema:
    """Parse a flat record schema from its JSON text."""
    doc = json.loads(schema_json)
    if doc.get("type") != "record":
        raise ValueError("only record schemas are supported")
    name = doc["name"]
    namespace = doc.get("namespace")
    if "." in name:
        namespace, name = name.rsplit(".", 1)
    fields = []
    for f in doc["fields"]:
        t = f["type"]
        branches = tuple(_branch(b) for b in t) if isinstance(t, list) else (_branch(t),)
        fields.append(Field(f["name"], FieldType(branches), "default" in f, f.get("default")))
    return RecordSchema(name, namespace, tuple(fields))


class DecodeError(ValueError):
    """The body is short, malformed, or has bytes left over."""


def _read_varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    result = 0
    shift = 0
    for _ in range(max_bytes):
        if pos >= len(buf):
            raise DecodeError("body ends inside a number")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return (result >> 1) ^ -(result & 1), pos
        shift += 7
    raise DecodeError("number is too long")


def _read_value(buf: bytes, pos: int, prim: str):
    if prim == "null":
        return None, pos
    if prim in ("int", "long"):
        number, pos = _read_varint(buf, pos, 5 if prim == "int" else 10)
        limit = 1 << (31 if prim == "int" else 63)
        if not -limit <= number < limit:
            raise DecodeError(f"number does not fit {prim}")
        return number, pos
    if prim == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise DecodeError("bad boolean")
        return buf[pos] == 1, pos + 1
    if prim in ("float", "double"):
        size = 4 if prim == "float" else 8
        if pos + size > len(buf):
            raise DecodeError("body ends inside a number")
        return struct.unpack_from("<f" if size == 4 else "<d", buf, pos)[0], pos + size
    size, pos = _read_varint(buf, pos, 10)
    if size < 0 or pos + size > len(buf):
        raise DecodeError("bad length")
    raw = bytes(buf[pos:pos + size])
    if prim == "string":
        try:
            return raw.decode("utf-8"), pos + size
        except UnicodeDecodeError as exc:
            raise DecodeError("bad UTF-8") from exc
    return raw, pos + size


def decode_body(buf: bytes, schema: RecordSchema) -> tuple:
    """Decode one record body; every byte must be used."""
    pos = 0
    values = []
    for f in schema.fields:
        branches = f.type.branches
        if len(branches) == 1:
            value, pos = _read_value(buf, pos, branches[0][0])
        else:
            index, pos = _read_varint(buf, pos, 10)
            if not 0 <= index < len(branches):
                raise DecodeError("bad union branch")
            value, pos = _read_value(buf, pos, branches[index][0])
        values.append(value)
    if pos != len(buf):
        raise DecodeError("bytes left after the record")
    return tuple(values)


def _varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def _write_value(prim: str, v) -> bytes:
    if prim == "null":
        return b""
    if prim in ("int", "long"):
        return _varint(int(v))
    if prim == "boolean":
        return b"\x01" if v else b"\x00"
    if prim == "float":
        return b"\x00\x00\xc0\x7f" if math.isnan(v) else struct.pack("<f", v)
    if prim == "double":
        return b"\x00\x00\x00\x00\x00\x00\xf8\x7f" if math.isnan(v) else struct.pack("<d", v)
    raw = v.encode("utf-8") if prim == "string" else bytes(v)
    return _varint(len(raw)) + raw


def encode_body(values, schema: RecordSchema) -> bytes:
    """Encode one record body from values in field order."""
    out = bytearray()
    for f, v in zip(schema.fields, values):
        branches = f.type.branches
        if len(branches) == 1:
            out += _write_value(branches[0][0], v)
        else:
            index = next(i for i, (b, _) in enumerate(branches) if (b == "null") == (v is None))
            out += _varint(index) + _write_value(branches[index][0], v)
    return bytes(out)


def tag(schema_id: int, body: bytes) -> bytes:
    """Prefix a body with the magic byte and the 4-byte big-endian schema id."""
    return MAGIC + schema_id.to_bytes(4, "big", signed=True) + body


# Schema resolution: can a reader schema read data written with a writer schema?

_PROMOTIONS = {
    "int": {"int", "long", "float", "double"},
    "long": {"long", "float", "double"},
    "float": {"float", "double"},
    "double": {"double"},
    "string": {"string", "bytes"},
    "bytes": {"bytes", "string"},
    "boolean": {"boolean"},
    "null": {"null"},
}


def _readable(writer: FieldType, reader: FieldType) -> bool:
    """Every writer branch must resolve to some reader branch."""
    reader_prims = {b for b, _ in reader.branches}
    for prim, _ in writer.branches:
        if not any(r in _PROMOTIONS[prim] for r in reader_prims):
            return False
    return True


def resolution_error(writer: RecordSchema, reader: RecordSchema) -> str | None:
    """Why ``reader`` cannot read ``writer`` data, or ``None`` when it can.

    Records match by unqualified name (namespaces are ignored); writer fields
    the reader lacks are skipped; a reader field missing in the writer needs a
    default; a shared field needs a readable type.  Logical types are
    annotations: a change on the same base type stays readable.  The first
    failing reader field, in reader order, names the reason.
    """
    if writer.name != reader.name:
        return f"NAME_MISMATCH:{reader.name}"
    for f in reader.fields:
        w = writer.field(f.name)
        if w is None:
            if not f.has_default:
                return f"READER_FIELD_MISSING_DEFAULT_VALUE:{f.name}"
        elif not _readable(w.type, f.type):
            return f"TYPE_MISMATCH:{f.name}"
    return None
