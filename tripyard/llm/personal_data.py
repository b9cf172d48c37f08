"""Find and mask personal data, also where it is disguised."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.common import slices, table

#: Kinds of personal data, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

#: The part of an address from its @ on; the part before is read backwards from there, so that
#: long runs of letters are passed over once.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Addresses are looked for within stretches of digits and dots, which are quick to find.
DOTTED = re.compile(r"[0-9][0-9.]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def detect(text: str) -> list[Span]:
    """Spans (start, end, kind) of plainly written identifiers, leftmost first for each kind."""
    found: list[Span] = []
    free = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            free = m.end()
            found.append((start, free, "email"))
    for stretch in DOTTED.finditer(text):
        if stretch[0].count(".") < 3:
            continue
        for m in IP.finditer(text, *stretch.span()):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((*m.span(), "ip"))
    for pattern, kind, low, high in ((CARD, "card", 14, 19), (PHONE, "phone", 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                found.append((*m.span(), kind))
    return found


#: Letters of other alphabets that look like Latin ones, and the Latin ones.
LOOKALIKES = dict(zip(
    "авеіјкмнорсѕтухԁһАВЕІЈКМНОРСЅТУХ" + "αεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeijkmhopcstyxdhABEIJKMHOPCSTYX" + "aeikvoptuxABEZHIKMNOPTYX",
    strict=True,
))


def _plain_characters() -> dict[int, str]:
    """One plain character for each disguised one: look-alikes, full-width forms, digits of
    any script, dashes and spaces. Lengths stay, and so do positions."""
    out = {ord(a): b for a, b in LOOKALIKES.items()}
    out |= {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    out |= {c: str(unicodedata.decimal(chr(c))) for c in range(0x80, 0x1FC00) if unicodedata.category(chr(c)) == "Nd"}
    out |= dict.fromkeys(range(0x2010, 0x2016), "-") | dict.fromkeys((0xA0, *range(0x2000, 0x200B), 0x202F), " ")
    return out | {0x2024: ".", 0x3002: ".", 0x2212: "-"}


PLAIN = _plain_characters()
#: Where ``PLAIN`` may have a character: anything but ASCII and the letters of western Europe.
FOREIGN = re.compile(r"[^\x00-\x9f\xa1-\xff]")
HIDDEN = "\u00ad\u200b\u200c\u200d\u2060\ufeff"  # soft hyphen, zero-width characters

#: Words for 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {word: str(i) for words in DIGIT_WORDS for i, word in enumerate(words.split())} | {"oh": "0"}
_WORD = r"(?:" + "|".join(sorted(DIGITS, key=len, reverse=True)) + r"|[0-9]+)"
#: Six or more digits in a row of which the first is a word; less is no identifier.
SPELLED = re.compile(rf"(?:\A|[\s(:;,])((?:plus\s+|\+\s*)?(?![0-9]){_WORD}(?:[ ,-]+{_WORD}){{5,}})\b", re.I)
BRACKETED = re.compile(r"[\[({]\s*(?:(at|@)|dot|\.)\s*[\])}]\s*", re.I)
#: Words that follow "at" in ordinary sentences, as in "at noon dot com shares fell".
NO_HOSTS = "all first home last least midnight most night noon once school work"
#: "name at host dot org" or "name at host.org"; " at " alone is an ordinary word.
WORDED = re.compile(
    rf"(?: (?:at|AT) (?!(?:{'|'.join(NO_HOSTS.split())})\b)|@)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?P<dots>(?: (?:dot|DOT) [A-Za-z0-9-]+)*)"
)
#: Hosts that people name after "at" only for their mailbox there.
MAIL_HOSTS = re.compile(r"(?:aol|gmail|gmx|googlemail|hotmail|icloud|outlook|proton|protonmail|yahoo)\.[A-Za-z]", re.I)
#: A name that ordinary words don't look like: letters joined by a dot, underscore or plus.
JOINED = re.compile(r"[A-Za-z][A-Za-z0-9]+[._+][A-Za-z0-9._+-]*[A-Za-z0-9]\Z")


def mailbox(text: str, start: int, host: str) -> bool:
    """Whether "at" from ``start`` on, before a plainly written host, stands for the @ of an address."""
    if "." not in host:
        return False
    first = start
    while first and text[first - 1] in LOCAL:
        first -= 1
    return first < start and bool(MAIL_HOSTS.match(host) or JOINED.match(text[first:start]))


def rewrites(text: str) -> list[Span]:
    """Replacements (start, end, new text) that undo disguises of more than one character."""
    out: list[Span] = [(i, i + 1, "") for c in HIDDEN if c in text for i in (m.start() for m in re.finditer(c, text))]
    for m in BRACKETED.finditer(text):
        start = m.start()
        while start and text[start - 1].isspace():
            start -= 1
        out.append((start, m.end(), "@" if m[1] else "."))
    for m in WORDED.finditer(text):
        if not m["dots"] and not (m[0][0] == " " and mailbox(text, m.start(), m[0][4:])):
            continue
        for part in re.finditer(" (at|dot) ", m[0], re.I):
            out.append((m.start() + part.start(), m.start() + part.end(), "@" if part[1].lower() == "at" else "."))
    for m in SPELLED.finditer(text) if not DIGITS.keys().isdisjoint(re.split(r"[\s,-]+", text.lower())) else ():
        for part in re.finditer(r"(plus|\+)\s*|[^\W\d]+|, *| {2,}", m[1], re.I):
            new = "+" if part[1] else DIGITS.get(part[0].lower(), " ")
            out.append((m.start(1) + part.start(), m.start(1) + part.end(), new))
    out.sort()
    return [r for i, r in enumerate(out) if not i or r[0] >= max(p[1] for p in out[max(0, i - 8):i])]


def find(text: str) -> list[tuple[int, int, str, bool]]:
    """Spans in source characters, by start and kind; the flag marks those found only after
    the text was normalised. A disguised span may enclose a plain one that covers a part of it."""
    base = detect(text)
    plain = text.translate(PLAIN) if not text.isascii() and FOREIGN.search(text) else text
    edits = rewrites(plain)
    extra: set[Span] = set()
    if edits or plain != text:
        pieces, at, length, starts = [], 0, 0, []
        for start, end, new in edits:
            pieces += [plain[at:start], new]
            length += start - at
            starts.append((length, length + len(new), start, end))
            length += len(new)
            at = end
        pieces.append(plain[at:])

        def source(place: int, last: bool) -> int:
            """The source character behind a normalised one: the first or the last that became it."""
            i = bisect_right(starts, (place, float("inf"))) - 1
            if i < 0:
                return place
            _, new_end, start, end = starts[i]
            if place < new_end:
                return end - 1 if last else start
            return end + place - new_end

        for start, end, kind in detect("".join(pieces)):
            span = (source(start, False), source(end - 1, True) + 1, kind)
            if not any(a <= span[0] and span[1] <= b for a, b, _ in base):
                extra.add(span)
    every = [(*s, False) for s in base] + [(*s, True) for s in extra]
    return sorted(every, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def mask(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind, as in ``<EMAIL>``."""
    out, at = [], 0
    spans = find(text)
    i = 0
    while i < len(spans):
        start, end, kind, _ = spans[i]
        while i + 1 < len(spans) and spans[i + 1][0] < end:
            i += 1
            end = max(end, spans[i][1])
        out += [text[at:start], f"<{kind.upper()}>"]
        at = end
        i += 1
    return "".join(out) + text[at:]


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Spans of personal data in every document.

    Returns a row for each row of ``docs``: ``doc_id`` and ``spans`` (``kind``, ``start``,
    ``end`` in characters, end exclusive, and ``disguised``), by start and kind. A null text
    counts as empty. Other columns are not read.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [
                [{"kind": k, "start": a, "end": b, "disguised": d} for a, b, k, d in find(t or "")]
                for t in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], names=["doc_id", "spans"])

    columns = F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string")
    return docs.select(*columns).mapInArrow(run, "doc_id bigint, spans array<struct<kind:string,start:int,end:int,disguised:boolean>>")


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` masked; null texts and other columns stay."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column = batch.column(place)
            new = pa.array([t and mask(t) for t in column.to_pylist()], column.type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], new, *batch.columns[place + 1:]], schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts of plainly written identifiers, a digest of
    their spans, and all spans with the disguised ones."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    plain = F.filter("spans", lambda s: ~s.disguised)
    count = lambda kind: F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(table(spark, base, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain)).cast("long").alias("n_disguised"),
    )
