"""Personal data in texts, also where it is disguised, with its place in the text as given.

Identifiers are first sought in the text itself. A text with signs of disguise
is then rewritten by a chain of transducers: look-alike characters become
ASCII, spelled digits become digits, and "at" and "dot" in brackets or between
words become signs. Each keeps the source place of every character it writes,
so what is found in the rewritten text is reported where it stands in the source.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match starts a run of digits: a later start in the same run can't match where that one didn't.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def emails(text: str) -> list[Span]:
    """Addresses, found from each @ outwards, so that text without one costs a single search."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            end = m.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def ips(text: str) -> list[Span]:
    """Dotted quads whose parts are at most 255."""
    small = lambda part: len(part := part.lstrip("0")) < 4 and int(part or 0) < 256
    return [m.span() for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def cards(text: str) -> list[Span]:
    """Runs of 12 to 19 digits, single spaces or hyphens between them, that pass the Luhn check."""
    runs = ((m.span(), m[0].replace(" ", "").replace("-", "")) for m in _CARD.finditer(text) if m.end() - m.start() >= 12)
    return [span for span, digits in runs if 12 <= len(digits) <= 19 and luhn(digits)]


def phones(text: str) -> list[Span]:
    """International numbers of 9 to 15 digits."""
    return [m.span() for m in _PHONE.finditer(text) if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]


FINDERS: dict[str, Callable[[str], list[Span]]] = dict(zip(KINDS, (emails, ips, cards, phones)))

#: Characters that look like ASCII ones: Cyrillic and Greek letters, and stops, signs and dashes.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧον․。｡﹒‐‑‒–﹣﹫", "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXov....-----@"))
#: Full-width forms repeat ASCII from ! to ~; decimal digits of Arabic, Persian and Devanagari script start at these code points.
_SAME = str.maketrans(
    LOOK_ALIKES | {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)} | {chr(zero + i): str(i) for zero in (0x660, 0x6F0, 0x966) for i in range(10)}
)
DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789"))
_DIGIT = "|".join(DIGIT_WORDS)
#: Numbers and spelled digits in a row.
_RUN = re.compile(rf"(?<![A-Za-z0-9])(?:(?:{_DIGIT})|[0-9]++)(?![A-Za-z])(?:[\x20,-]++(?:(?:{_DIGIT})|[0-9]++)(?![A-Za-z]))*+", re.IGNORECASE)
_SPELLED = re.compile(_DIGIT, re.IGNORECASE)
_SIGN = {"at": "@", "dot": ".", "@": "@", ".": "."}
_BRACKETED = re.compile(r"\s{0,3}[\[({<]\s{0,3}(at|dot|@|\.)\s{0,3}[\])}>]\s{0,3}", re.IGNORECASE)
#: "name at host dot com": bare words count only together and with a short last part.
_WORDED = re.compile(r"(?<=[A-Za-z0-9])\x20at\x20(?=[A-Za-z0-9-]{1,63}(?:(?:\x20dot\x20|\.)[A-Za-z0-9-]{1,63}){0,3}\x20dot\x20[A-Za-z]{2,6}(?![A-Za-z]))", re.IGNORECASE)
_DOT = re.compile(r"\x20dot\x20", re.IGNORECASE)
#: "name @ host . com", and numbers of an IP address set apart in the same way or by words.
_SPACED = re.compile(r"(?<=[A-Za-z0-9])\x20@\x20[A-Za-z0-9-]{1,63}(?:(?:\x20\.\x20|\.)[A-Za-z0-9-]{1,63}){0,3}(?:\x20\.\x20|\.)[a-z]{2,6}(?![A-Za-z])")
_SPACED_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:\x20(?:dot|\.)\x20[0-9]{1,3}){3}(?![0-9])", re.IGNORECASE)
_SPACED_SIGN = re.compile(r"\x20(dot|\.|@)\x20", re.IGNORECASE)
_SIGNS_OF_DISGUISE = re.compile(
    "[" + "".join(map(re.escape, map(chr, _SAME))) + rf"]|[\[({{<]\s{{0,3}}(?:at|dot|@|\.)\s{{0,3}}[\])}}>]|\x20dot\x20|\x20@\x20|[0-9]\x20\.\x20[0-9]"
    rf"|(?<![A-Za-z])(?:{_DIGIT})[\x20,-]+(?:{_DIGIT}|[0-9])|[0-9][\x20,-]+(?:{_DIGIT})(?![A-Za-z])", re.IGNORECASE
)


class Rewritten:
    """A text with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text.translate(_SAME)
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1
        self.changed = np.fromiter(map(str.__ne__, text, self.text), bool, len(text))

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Put a string in place of each (start, end); all of it then comes from that whole span."""
        if not edits:
            return
        text, keep, at = [], [], 0
        starts, ends, changed = [], [], []
        for start, end, new in edits:
            text += self.text[at:start], new
            for own, have in ((starts, self.starts), (ends, self.ends), (changed, self.changed)):
                own.append(have[at:start])
            starts.append(np.full(len(new), self.starts[start]))
            ends.append(np.full(len(new), self.ends[end - 1]))
            changed.append(np.ones(len(new), bool))
            at = end
        self.text = "".join([*text, self.text[at:]])
        self.starts, self.ends, self.changed = (np.concatenate([*own, have[at:]]) for own, have in ((starts, self.starts), (ends, self.ends), (changed, self.changed)))


def deobfuscated(text: str) -> Rewritten:
    """The text with look-alikes, spelled digits and at/dot disguises made plain."""
    out = Rewritten(text)
    edits = []
    for m in _RUN.finditer(out.text):
        if _SPELLED.search(m[0]):
            digits = "".join(DIGIT_WORDS.get(w.lower(), w) for w in re.split(r"[\x20,-]+", m[0]))
            if len(digits) >= 3:
                edits.append((*m.span(), digits))
    out.replace(edits)
    out.replace([(*m.span(), _SIGN[m[1].lower()]) for m in _BRACKETED.finditer(out.text)])
    out.replace([(*m.span(), "@") for m in _WORDED.finditer(out.text)])
    for spaced in (_SPACED, _SPACED_IP):
        out.replace([(*sign.span(), _SIGN[sign[1].lower()]) for m in spaced.finditer(out.text) for sign in _SPACED_SIGN.finditer(out.text, *m.span())])
    edits, after = [], 0
    for m in _DOT.finditer(out.text):
        # Only a dot in an address: an @ stands before it with nothing but host characters between.
        begin = max(after, m.start() - 256)
        host = out.text[begin : m.start()].rpartition("@")
        if host[1] and re.fullmatch(r"[A-Za-z0-9.-]+(?:\x20dot\x20[A-Za-z0-9-]+)*", host[2], re.IGNORECASE):
            edits.append((*m.span(), "."))
    out.replace(edits)
    return out


def personal_spans(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Spans (start, end, kind) found in the text as given, and further ones found only behind a disguise.

    A disguised identifier may hold a part that is found as given; both are listed then.
    """
    base = [(*span, kind) for kind, find in FINDERS.items() for span in find(text)]
    if not _SIGNS_OF_DISGUISE.search(text):
        return base, []
    plain = deobfuscated(text)
    more = []
    for kind, find in FINDERS.items():
        own = [span for *span, k in base if k == kind]
        for start, end in find(plain.text):
            span = [int(plain.starts[start]), int(plain.ends[end - 1])]
            # Spans of a kind don't overlap: only the last one that begins by here can hold this one.
            i = bisect_right(own, span[0], key=lambda s: s[0]) - 1
            if plain.changed[start:end].any() and not (i >= 0 and span[1] <= own[i][1]):
                more.append((*span, kind))
    return base, more


def listed(spans: list[tuple[int, int, str]]) -> str:
    """kind:start:end of each span by start, then kind, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long"


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of docs (doc_id and text), one row per document.

    n_email to n_phone count, and base_sha256 digests, the spans found in the
    text as given; spans lists all, with the n_disguised ones found behind a
    disguise. Places count characters, ends are exclusive. Null texts count as
    empty. Rows are handled one by one, so null and repeated ids stay as they are.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                base, more = personal_spans(text.as_py() or "")
                kinds = [kind for *_, kind in base]
                digest = hashlib.sha256(listed(base).encode()).hexdigest()
                rows.append((*map(kinds.count, KINDS), digest, listed(base + more), len(more)))
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(find, SCHEMA)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
