"""Secrets in texts: known token shapes, and literals that reach sensitive names.

Three patterns find assignments to password-like words, cloud access ids and
long hexadecimal strings. Beside them a small lexer reads the assignments in
source code and configuration (``name = "literal"``, ``"name": "literal"``,
``name: type = "literal"``, ``a = b = "literal"``, ``NAME=literal``), follows constants through later assignments and joins
(``key = prefix + "..."``), and scores each literal by the names that it reaches
and by how random it looks. So a secret is found where it is written, even if the
sensitive name appears elsewhere.

Offsets count code points, with the end exclusive. A null or empty text has no
findings; each row is searched by itself and in whole.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import tables

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "named")
FOUND = "array<struct<kind:string,start:int,end:int,secret:int>>"

NAME = r"[A-Za-z_$][\w$.\-]*+"
LITERAL = r"\"(?:[^\"\\\n]|\\.)*+\"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`"
QUOTED = re.compile(LITERAL)
#: A name and its assignment sign. A Go type can stand between them.
NAMED = re.compile(rf"(?<![\w$.\-])(?!(?:var|let|const)[ \t])({NAME})[\"'\]]*+(?:[ \t]++string(?=[ \t]*+=))?+[ \t]*+(?::=|=>|[:=](?![=:]))[ \t]*+")
TYPE = r"[&*]*+(?:'\w++[ \t]++)?+(?:mut[ \t]++)?+[A-Za-z_$][\w$.\-]*+(?:::\w++)*+(?:\[(?:[^\]:=\n]*+\])++|<(?:[^>:=\n]*+>)++)?+[?!*]?+"
#: What can follow the sign before the value: a type, or the next name of a chained assignment, with a sign of its own.
#: The sign has a space before it or a literal after it, as encoded values can also end in =.
NEXT = re.compile(rf"({TYPE}(?:[ \t]*+\|[ \t]*+{TYPE})*+)(?:[ \t]++:?=(?![=>~])[ \t]*+(?=\S)|:?=(?=[\"'`]))[ \t]*+")
#: A label before the name that has the value, as in a log line.
LABEL = re.compile(rf"{NAME}[\"'\]]*+[ \t]*+:(?=[ \t\"'`])")
#: What stands right of the sign: literals and names joined by +, or a bare value, which ends where a web address has its next parameter.
VALUE = re.compile(rf"(?:{LITERAL}|{NAME})(?:[ \t]*+\+[ \t]*+(?:{LITERAL}|{NAME}))*+(?![^\s,;)}}\]])|(?:[^\s,;&\"'(){{}}\[\]<>]++|&(?!(?:amp;)?[\w.\-]++=))++")
#: Types that are no names of constants.
TYPES = frozenset(("str", "string", "String", "bytes", "char", "text", "any", "Any", "object"))
TERM = re.compile(rf"({LITERAL})|({NAME})")
#: Parts of names and how strongly they tell of a secret value.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0, "privatekey": 1.0,
    "accesskey": 1.0, "secretkey": 1.0, "credential": 0.9, "bearer": 0.8, "signingkey": 0.9, "encryptionkey": 0.9, "connectionstring": 0.7,
}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|<.*>|\$\{.*|\{\{.*|%\w+%|none|null|true|false|undefined|change_?me|your.*|example.*|placeholder|redacted)$")
THRESHOLD = 0.6
REDACTED = "[REDACTED]"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    secret: int  #: where the secret value itself starts


def name_score(name: str) -> float:
    flat = re.sub(r"[^a-z]", "", name.lower())
    return max((score for part, score in SENSITIVE.items() if part in flat), default=0.0)


def shortened(value: str) -> str:
    return value if len(value) <= 64 else value[:32] + value[-32:]


def value_score(counts: Counter[str], short: str) -> float:
    """0 to 1, from how often a value holds each character and its beginning and end: long values of many
    different characters look like secrets, words and placeholders do not."""
    size = counts.total()
    if size < 6 or " " in counts or PLACEHOLDER.match(short):
        return 0.0
    entropy = -sum(n / size * math.log2(n / size) for n in counts.values())
    kinds = sum(bool(re.search(p, "".join(counts))) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9]"))
    return min(1.0, entropy / 3) * (1.0 if kinds > 1 else 0.55)


class Constants:
    """What names stand for. Each value is a list of literals, as (start, end), and of earlier values, as their numbers,
    so constants that build on each other take no more time and room than the text that writes them."""

    def __init__(self, text: str):
        self.text = text
        self.named: dict[str, int] = {}
        self.values: list[list[tuple[int, int] | int]] = []
        self.summaries: dict[int, tuple[Counter[str], str]] = {}

    def add(self, parts: list[tuple[int, int] | int]) -> int:
        if len(parts) == 1 and isinstance(parts[0], int):
            return parts[0]
        self.values.append(parts)
        if len(parts) > 1:
            self.summary(len(self.values) - 1)
        return len(self.values) - 1

    def summary(self, value: int) -> tuple[Counter[str], str]:
        """What ``value_score`` needs, from the summaries of the parts."""
        if value not in self.summaries:
            counts, short = Counter(), ""
            for part in self.values[value]:
                literal = self.text[slice(*part)] if isinstance(part, tuple) else None
                more = self.summary(part) if literal is None else (Counter(literal), shortened(literal))
                counts.update(more[0])
                short = shortened(short + more[1])
            self.summaries[value] = counts, short
        return self.summaries[value]

    def literals(self, value: int, known: set[int]) -> list[tuple[int, int]]:
        """The literals of a value but for those of ``known`` values, which it adds to."""
        found, left = [], [value]
        while left:
            if isinstance(part := left.pop(), tuple):
                found.append(part)
            elif part not in known:
                known.add(part)
                left += self.values[part]
        return found


def named_literals(text: str) -> list[Finding]:
    """Literals that reach a sensitive name, directly or over other constants."""
    constants, at = Constants(text), 0
    found: set[tuple[int, int]] = set()
    known: set[int] = set()
    while pair := NAMED.search(text, at):
        names, at = [pair[1]], pair.end()
        while more := NEXT.match(text, at):
            names += [more[1]] if more[1] not in TYPES else []
            at = more.end()
        score = max(map(name_score, names))
        if LABEL.match(text, at) or not score and NAMED.match(text, at):
            continue  # the value belongs to a later name
        if not (value := VALUE.match(text, at)):
            continue
        start, at = value.span()
        terms = [*TERM.finditer(text, start, at)]
        if terms and terms[0].start() == start and (terms[0][1] or terms[0][2] in constants.named):
            parts = [(t.start() + 1, t.end() - 1) if t[1] else constants.named[t[2]] for t in terms if t[1] or t[2] in constants.named]
        else:
            parts = [value.span()]
        number = constants.add(parts)
        constants.named.update(dict.fromkeys(names, number))
        if score and score * value_score(*constants.summary(number)) >= THRESHOLD:
            found.update((a, b) for a, b in constants.literals(number, known) if b > a)
    return [Finding("named", a, b, a) for a, b in found]


def find(text: str | None) -> list[Finding]:
    """All findings of a text, by start and kind. Named literals inside a known shape are left out;
    a literal that a known shape reads only in part is found whole."""
    text = text or ""
    pairs = ":" in text or "=" in text
    found = [Finding("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6] if pairs else []
    named = {Finding("named", f.secret, m.end() - 1, f.secret) for f in found if (m := QUOTED.match(text, f.secret - 1))}
    found += [Finding("access", *m.span(), m.start()) for m in ACCESS.finditer(text)]
    found += [Finding("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    if pairs and (named := named.union(named_literals(text))):
        known = sorted((f.start, f.end) for f in found)
        reach = [*accumulate((b for _, b in known), max)]  # how far the spans up to each one cover
        found += [f for f in named if not (i := bisect_right(known, f.start, key=itemgetter(0))) or reach[i - 1] < f.end]
    return sorted(found, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def redact(text: str | None) -> str | None:
    """The text with every secret value replaced; the names stay."""
    out, at = [], 0
    for start, end in sorted((f.secret, f.end) for f in find(text)):
        if end > at:
            out += [text[at:start], REDACTED] if start >= at else []
            at = end
    return "".join(out) + text[at:] if out else text


def findings(text: Column | str) -> Column:
    """``array<struct<kind, start, end, secret>>`` of a text column."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.int32())]))

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([[f._asdict() for f in find(t.as_py())] for t in texts], kind)

    return F.arrow_udf(of, FOUND)(text)


def redacted(text: Column | str) -> Column:
    return F.arrow_udf(lambda texts: pa.array([redact(t.as_py()) for t in texts], pa.string()), "string")(text)


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with secret values replaced in their texts; ``n_chars`` follows the text."""
    text = documents.withColumn("text", redacted("text"))
    return text.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many findings of each known shape, their digest, and all spans as kind:start:end."""
    found = tables.read(spark, folder, "documents").select("doc_id", findings("text").alias("found"))
    spans = lambda rows: F.array_join(F.transform(rows, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(spans(F.filter("found", lambda f: f["kind"] != "named")), 256).alias("base_sha256"),
        spans(F.col("found")).alias("spans"),
    )
