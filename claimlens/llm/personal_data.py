"""Personal data in texts: where it stands, and of what kind.

An Aho-Corasick automaton finds anchors in one pass over a text: at-signs, URL
schemes, plus signs before digits, digits in a row, and words that announce an
identifier. From each anchor a small parser finds where the item begins and
ends, and checks it. Spans are in characters, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds with a fixed definition, in the order in which spans that begin together are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "secret")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = "0123456789"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
CALL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[A-Za-z0-9._~%!$&'*+,;=-]+:[^\s/@]+@[A-Za-z0-9.-]+")
IDENTIFIER = re.compile(r"(?:\s{0,3}(?i:number|num|no|nr|id)\b\.?)?[\s:=#\"']{1,6}([A-Za-z]{0,4}[0-9](?:[ -]?[A-Za-z0-9]){5,33})")
SECRET = re.compile(r"[\s:=\"']{1,6}([A-Za-z0-9_\-+/]{16,})")

# In lower case; texts may write them in any.
ACCOUNT_CUES = ("iban", "account", "passport", "ssn", "social security", "tax id", "driving licence", "driver license", "routing")
SECRET_CUES = ("token", "password", "api_key", "api-key", "secret")

_LOWER = {a: a + 32 for a in range(ord("A"), ord("Z") + 1)}

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _count(text: str) -> int:
    return sum(c in DIGITS for c in text)


class Finder:
    """Finds the personal data of one text after the other."""

    def __init__(self) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        anchors: dict[str, list[Callable]] = {"@": [self._email], "://": [self._login]}
        for a in DIGITS:
            anchors[f"+{a}"] = [self._phone]
            for b in DIGITS:
                anchors[f"{a}.{b}"] = [self._ip]
                for between in ("", " ", "-"):
                    anchors[f"{a}{between}{b}"] = [self._card]
        for cue in (*ACCOUNT_CUES, *SECRET_CUES):
            parser = self._account if cue in ACCOUNT_CUES else self._secret
            anchors[cue] = [parser]
        for anchor, (parser,) in anchors.items():
            self.automaton.add_word(anchor, (len(anchor), parser))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[Span]:
        """All spans in order of their begin, then of their kind."""
        self.done = dict.fromkeys(KINDS, 0)  # up to where each kind has been read
        found = []
        lowered = text.lower()
        if len(lowered) != len(text):  # some capitals become two characters
            lowered = text.translate(_LOWER)
        for last, (length, parser) in self.automaton.iter(lowered):
            if span := parser(text, last - length + 1, last + 1):
                found.append(span)
        return sorted(set(found), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))

    def _email(self, text: str, at: int, end: int) -> Span | None:
        start = at
        while start > self.done["email"] and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, end) if start < at else None
        if not domain:
            return None
        self.done["email"] = domain.end()
        return start, domain.end(), "email"

    def _run_start(self, text: str, at: int, done: int) -> int:
        while at > done and text[at - 1] in DIGITS:
            at -= 1
        return at

    def _ip(self, text: str, at: int, end: int) -> Span | None:
        if at < self.done["ip"]:
            return None
        found = ADDRESS.match(text, self._run_start(text, at, self.done["ip"]))
        if not found:
            return None
        self.done["ip"] = found.end()
        parts = (p.lstrip("0") or "0" for p in found[0].split("."))
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            return found.start(), found.end(), "ip"
        return None

    def _card(self, text: str, at: int, end: int) -> Span | None:
        if at < self.done["card"]:
            return None
        found = NUMBER.match(text, at)
        self.done["card"] = found.end()
        digits = found[0].replace(" ", "").replace("-", "")
        return (at, found.end(), "card") if 14 <= len(digits) <= 19 and luhn(digits) else None

    def _phone(self, text: str, at: int, end: int) -> Span | None:
        found = CALL.match(text, at)
        return (at, found.end(), "phone") if found and 10 <= _count(found[0]) <= 15 else None

    def _login(self, text: str, at: int, end: int) -> Span | None:
        """A user name and password inside a URL."""
        found = LOGIN.match(text, end)
        return (end, found.end(), "login") if found else None

    def _account(self, text: str, at: int, end: int) -> Span | None:
        """An account or document number that a cue announces; IBANs must have the right check digits."""
        found = IDENTIFIER.match(text, end)
        if not found or found.start(1) < self.done["account"]:
            return None
        if text[at:end].lower() == "iban":
            number = found[1].replace(" ", "").replace("-", "").upper()
            if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", number):
                return None
            if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 != 1:
                return None
        self.done["account"] = found.end(1)
        return found.start(1), found.end(1), "account"

    def _secret(self, text: str, at: int, end: int) -> Span | None:
        """A key or token that a cue announces: long, with letters and digits."""
        found = SECRET.match(text, end)
        if found and 0 < _count(found[1]) < len(found[1]):
            return found.start(1), found.end(1), "secret"
        return None


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of each document and its ``spans`` (``start``, ``end``, ``kind``) in order of the text.

    A null text counts as empty. Rows come back one for one, repeated ones and
    ones without an id included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = [
                [{"start": a, "end": b, "kind": k} for a, b, k in finder.find(text.as_py() or "")] for text in batch["text"]
            ]
            yield pa.record_batch([batch["id"], pa.array(found, kind)], ["id", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spans = found.mapInArrow(run, f"id {kind}, spans ARRAY<STRUCT<start: LONG, end: LONG, kind: STRING>>")
    return spans.withColumnRenamed("id", id_column)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many items of each main kind, a digest of their spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(number(kind) for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
