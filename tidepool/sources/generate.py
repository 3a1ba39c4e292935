"""Synthetic keyed records from field rules, at any size, reproducible from a seed.

Rules follow the usual data-generator vocabulary: ``iteration`` (a counter,
optionally wrapping), ``regex`` (literals, ``[class]`` and ``{n}`` repeats),
``options`` (pick from a list) and ``range`` (``min`` inclusive, ``max``
exclusive).  Rows come from ``spark.range(n)``; every value is a function of
``xxhash64(seed, i, field, position)``, so the same parameters give the same
rows however the range is split into partitions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TWO_53 = float(1 << 53)


@dataclass(frozen=True)
class Iteration:
    start: int = 0
    step: int = 1
    max: int | None = None


@dataclass(frozen=True)
class Regex:
    pattern: str


@dataclass(frozen=True)
class Options:
    values: tuple = field(default_factory=tuple)


@dataclass(frozen=True)
class Range:
    min: float
    max: float
    kind: str = "int"  # int, long, float or double


def _hash(seed: int, name: str, pos: int = 0) -> Column:
    return F.xxhash64(F.lit(seed), F.col("i"), F.lit(name), F.lit(pos))


def _unit(seed: int, name: str) -> Column:
    """A uniform double in [0, 1) from the row's hash."""
    return F.pmod(_hash(seed, name), F.lit(1 << 53)).cast("double") / F.lit(TWO_53)


def _expand_class(body: str) -> list[str]:
    chars: list[str] = []
    i = 0
    while i < len(body):
        if i + 2 < len(body) and body[i + 1] == "-":
            chars.extend(chr(c) for c in range(ord(body[i]), ord(body[i + 2]) + 1))
            i += 3
        else:
            chars.append(body[i])
            i += 1
    return chars


_TOKEN = re.compile(r"\[([^\]]+)\](?:\{(\d+)\})?|\\(.)|([^\[\\])")


def regex_parts(pattern: str) -> list[tuple[str, object]]:
    """Split a generator pattern into literal text and character classes."""
    parts: list[tuple[str, object]] = []
    for m in _TOKEN.finditer(pattern):
        if m.group(1) is not None:
            chars = _expand_class(m.group(1))
            for _ in range(int(m.group(2) or 1)):
                parts.append(("class", chars))
        else:
            parts.append(("text", m.group(3) or m.group(4)))
    return parts


def rule_column(rule, seed: int, name: str) -> Column:
    if isinstance(rule, Iteration):
        value = F.col("i") * F.lit(rule.step)
        if rule.max is not None:
            span = (rule.max - rule.start) // rule.step + 1
            value = F.pmod(F.col("i"), F.lit(span)) * F.lit(rule.step)
        return (F.lit(rule.start) + value).cast("long")
    if isinstance(rule, Options):
        values = F.array(*[F.lit(v) for v in rule.values])
        return F.element_at(values, (F.pmod(_hash(seed, name), F.lit(len(rule.values))) + 1).cast("int"))
    if isinstance(rule, Range):
        if rule.kind in ("int", "long"):
            span = int(rule.max) - int(rule.min)
            return (F.lit(int(rule.min)) + F.pmod(_hash(seed, name), F.lit(span))).cast(rule.kind)
        value = F.lit(float(rule.min)) + _unit(seed, name) * F.lit(float(rule.max) - float(rule.min))
        if rule.kind == "float":
            below = float(np.nextafter(np.float32(rule.max), np.float32(rule.min)))
            as_float = value.cast("float")
            return F.when(as_float >= F.lit(rule.max).cast("float"), F.lit(below).cast("float")).otherwise(as_float)
        return value
    if isinstance(rule, Regex):
        pieces = []
        for pos, (kind, payload) in enumerate(regex_parts(rule.pattern)):
            if kind == "text":
                pieces.append(F.lit(payload))
            else:
                chars = F.array(*[F.lit(c) for c in payload])
                pieces.append(F.element_at(chars, (F.pmod(_hash(seed, name, pos), F.lit(len(payload))) + 1).cast("int")))
        return F.concat(*pieces)
    raise TypeError(f"unknown rule {rule!r}")


def generate(spark: SparkSession, n: int, seed: int, rules: dict, num_partitions: int | None = None) -> DataFrame:
    """``n`` rows with column ``i`` and one column per rule, in rule order."""
    base = spark.range(0, n, 1, num_partitions).withColumnRenamed("id", "i")
    return base.select("i", *[rule_column(rule, seed, name).alias(name) for name, rule in rules.items()])
