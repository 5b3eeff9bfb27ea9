"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Kinds: ``email``, ``ip`` (parts up to 255), ``card`` (16 to 19 digits with a valid Luhn sum),
``phone`` (8 to 15 digits after a plus sign) and ``iban`` (its country's length, valid modulo 97). Texts stay in the
task that reads them; only spans leave it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.llm.rows import row_text
from biotope.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
#: A domain after an @; what stands before the @ is found backwards from it.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b([A-Z]{2})[0-9]{2}")
#: Characters of an account number by country code.
IBAN_SIZES = {code: size for size, codes in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for code in codes.split()}
#: What follows the check digits in a number of each size.
IBAN_REST = {size: re.compile(rf"(?: ?[A-Z0-9]){{{size - 4}}}\b") for size in range(34, 14, -1)}
#: Words that, shortly before a span, make its kind more likely.
CONTEXT = {
    "email": ("mail", "contact", "write to", "kontakt", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "adresse", "dirección"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
#: Score of a confirmed span without context: kinds with a checksum are surer than plain patterns.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number without spaces has valid check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses. A run of permitted characters before an @ is read backwards from
    the @, so text without any @ costs one search."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
            done = match.end()
        at = text.find("@", max(at + 1, done))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers with valid check digits, of the length that their country prescribes or, for
    other codes, the greatest that is valid. Where there is none, the search goes on right after the
    supposed check digits, as a number may begin there."""
    head = IBAN.search(text)
    while head:
        end = head.end()
        sizes = [IBAN_SIZES[head[1]]] if head[1] in IBAN_SIZES else IBAN_REST
        for rest in filter(None, (IBAN_REST[size].match(text, end) for size in sizes)):
            if mod97((head[0] + rest[0]).replace(" ", "")):
                end = rest.end()
                yield head.start(), end
                break
        head = IBAN.search(text, end)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Confirmed spans as (kind, start, end) in code points, by kind, then start."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16
              and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    spans += [("iban", *s) for s in _accounts(text)]
    return spans


def score(text: str, kind: str, start: int, window: int = 40) -> float:
    """The kind's prior, moved half-way to 1 by a context word in the ``window`` characters before."""
    before = text[max(0, start - window):start].lower()
    prior = PRIOR[kind]
    return prior + (1 - prior) / 2 if any(word in before for word in CONTEXT[kind]) else prior


def _span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[{"kind": k, "start": a, "end": b, "score": score(t, k, a)} for k, a, b in find_spans(t)]
                 for t in (x.as_py() for x in batch.column("text"))]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row: spans of kind, start, end (code points, end exclusive)
    and score. Null and empty texts have no spans; a null doc_id stays null."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_text().alias("text")).mapInArrow(
        _span_batches, f"doc_id long, spans {SPAN}")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: spans counted by kind, a digest of the base kinds' spans, all spans as text, and the score
    of each, in the same order."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))
