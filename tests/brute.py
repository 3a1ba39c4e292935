"""Brute-force, single-process versions of the log rules, for tests only.

They read Parquet with pandas and follow each rule literally, row by row, so
they share no code with the Spark jobs they check.
"""

from __future__ import annotations

import json
import os

import pandas as pd


def table(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def distinct(df: pd.DataFrame) -> pd.DataFrame:
    return df.drop_duplicates(["log_partition", "log_offset"]).reset_index(drop=True)


def _zigzag(buf, pos):
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise ValueError
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos, shift // 7


def _fields(schema_json):
    out = []
    for f in json.loads(schema_json)["fields"]:
        out.append((f["name"], isinstance(f["type"], list)))
    return out


def decode_all(tables_dir: str) -> pd.DataFrame:
    versions = table(tables_dir, "schema_versions")
    writers = {int(r.schema_id): (int(r.version), _fields(r.schema_json))
               for r in versions.itertuples() if r.subject == "temperature_log-value"}
    log = distinct(table(tables_dir, "temperature_log"))
    rows = []
    for r in log.itertuples():
        out = dict(log_partition=r.log_partition, log_offset=r.log_offset, record_ts=r.record_ts,
                   record_key=r.record_key, schema_id=None, version=None, id=None, temperature=None,
                   humidity=None, read_at=None, error=None)
        v = r.value
        if v is None:
            out["error"] = "TOMBSTONE"
        elif len(v) < 5 or v[0] != 0:
            out["error"] = "BAD_MAGIC"
        else:
            sid = int.from_bytes(v[1:5], "big", signed=True)
            out["schema_id"] = sid
            if sid not in writers:
                out["error"] = "UNKNOWN_SCHEMA"
            else:
                version, fields = writers[sid]
                out["version"] = version
                body = v[5:]
                pos = 0
                vals = {}
                try:
                    for name, is_union in fields:
                        if is_union:
                            branch, pos, _ = _zigzag(body, pos)
                            if branch == 0:
                                vals[name] = None
                                continue
                            if branch != 1:
                                raise ValueError
                        val, pos, nbytes = _zigzag(body, pos)
                        if name != "read_at" and (nbytes > 5 or not -(2 ** 31) <= val < 2 ** 31):
                            raise ValueError
                        vals[name] = val
                    if pos != len(body):
                        raise ValueError
                except ValueError:
                    out["error"] = "BAD_BODY"
                    vals = {}
                for k, val in vals.items():
                    if k == "read_at" and val is not None:
                        val = pd.Timestamp("1970-01-01") + pd.Timedelta(milliseconds=val)
                    out[k] = val
        rows.append(out)
    return pd.DataFrame(rows)
