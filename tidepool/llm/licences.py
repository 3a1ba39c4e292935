"""Licence notices in texts: named licences, identifier tags and what their terms allow.

An Aho-Corasick automaton finds all notice phrases, and the tag that comes before a licence expression, in one pass
over a text's words.  Expressions such as ``(MIT OR Apache-2.0) AND CC-BY-4.0`` are evaluated by a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, and its label.  Other signs than letters and digits may stand between the words.
NOTICES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Further phrases, which only add labels.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl", "mozilla public license": "mpl",
    "eclipse public license": "epl", "bsd license": "bsd", "isc license": "isc", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd", "cc0": "cc0", "unlicense": "unlicense", "all rights reserved": "reserved",
    "creative commons attribution": "cc-by", "permission is hereby granted free of charge": "mit",
}
TAG = "spdx license identifier"
#: How freely a text may be used again, from 0 (not at all) to 1, by the label's beginning; the longest one counts.
FREEDOM = {
    "gpl": 0.3, "agpl": 0.2, "lgpl": 0.5, "mpl": 0.6, "epl": 0.6, "apache": 0.9, "mit": 0.9, "bsd": 0.9, "isc": 0.9,
    "cc-by": 0.8, "cc-by-sa": 0.4, "cc-by-nc": 0.2, "cc-by-nd": 0.1, "cc0": 1.0, "unlicense": 1.0, "reserved": 0.0,
}
UNKNOWN = 0.1
#: Signs that part words: all of ASCII but letters and digits.  A to Z become lower case.
_PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A or 0x30 <= b <= 0x39 else 0x20 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_LINE = re.compile(rb"[^\r\n]*")
_PART = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def freedom(label: str) -> float:
    known = [name for name in FREEDOM if label == name or label.startswith((f"{name}-", f"{name}+"))]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """Licences named by an expression, and how freely its terms let a text be used.

    ``or`` leaves the choice, so the freer side counts; with ``and`` the stricter one does; an exception after ``with`` halves
    what a licence still forbids.  ``with`` binds closest, then ``and``.  The expression ends where the grammar does, so
    words after it do no harm; None if it doesn't begin with a whole expression.
    """
    labels, values, waiting = [], [], []

    def apply() -> None:
        sign, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(max(left, right) if sign == "or" else min(left, right) if sign == "and" else (left + 1) / 2)

    operand = True  # whether a licence or an opening bracket comes next
    for part in _PART.findall(expression):
        sign = part.lower()
        if operand:
            if sign == "(":
                waiting.append(sign)
            elif sign == ")" or sign in _BINDS:
                break
            else:
                if not waiting or waiting[-1] != "with":
                    labels.append(sign.rstrip(".:"))
                values.append(freedom(sign))
                operand = False
        elif sign in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[sign]:
                apply()
            waiting.append(sign)
            operand = True
        elif sign == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand or "(" in waiting:
        return None
    while waiting:
        apply()
    return labels, values[0]


def scanner(notices: dict[str, str], more: dict[str, str]):
    """A function from a text to its words, places, first and last place, labels of ``notices``, all labels and freedom."""
    import ahocorasick

    found_by = ahocorasick.Automaton()
    for phrase in {*notices, *more, TAG}:
        found_by.add_word(f" {phrase} ", phrase)
    found_by.make_automaton()

    def scan(text: str) -> tuple[int, int, int | None, int | None, list[str], list[str], float]:
        data = text.encode()
        words = data.translate(_PLAIN).split()
        line = f" {b' '.join(words).decode('latin-1')} "
        base, labels, terms, places = set(), set(), [], []
        at, seen, ends = 0, 0, []
        for end, phrase in found_by.iter(line):
            seen += line.count(" ", at, end)  # spaces before the one that ends the phrase: one for each word so far
            at, first = end, seen - phrase.count(" ") - 1
            if phrase in notices:
                places.append(first)
                base.add(notices[phrase])
            elif phrase == TAG:
                ends = ends or [word.end() for word in _WORD.finditer(data)]
                if known := evaluate(_LINE.match(data, ends[seen - 1])[0].decode()):
                    labels.update(known[0])
                    terms.append(known[1])
                continue
            label = notices.get(phrase) or more[phrase]
            labels.add(label)
            terms.append(freedom(label))
        return len(words), len(places), min(places, default=None), max(places, default=None), sorted(base), sorted(labels | base), min(terms, default=0.0)

    return scan


FOUND = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
         ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]


def licences(docs: DataFrame, notices: dict[str, str] = NOTICES, more: dict[str, str] = MORE_NOTICES, text_col: str = "text") -> DataFrame:
    """The rows with what each whole text says of its licence.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often phrases of ``notices`` stand in the text, and the number of the
    word (from 0) where the first and the last begin, or null; ``base_labels``: their distinct labels, sorted; ``labels``: also those
    of ``more`` and of expressions after an identifier tag; ``score``: how freely the strictest of all the terms
    found lets the text be used again, 0 where it names none.  Null texts count as empty.  Columns of these names are replaced.
    """
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = scanner(notices, more)
        for texts in batches:
            rows = [scan(text.as_py() or "") for text in texts]
            yield pa.StructArray.from_arrays([pa.array([row[k] for row in rows], kind) for k, (_, kind) in enumerate(FOUND)], [name for name, _ in FOUND])

    kind = "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:array<string>,labels:array<string>,score:double>"
    names = [name for name, _ in FOUND]
    # Marked so that Spark runs it once for all the columns.
    found = F.arrow_udf(scanned, kind).asNondeterministic()(F.col(text_col))
    aside = F.struct(F.lit(True).alias("row"), *[F.col(c).alias(f"own_{c}") for c in docs.columns if c not in names])
    return docs.select(aside.alias("own"), found.alias("found")).select(
        *[F.col(f"own.own_{c}").alias(c) for c in docs.columns if c not in names], *[F.col(f"found.{name}").alias(name) for name in names])
