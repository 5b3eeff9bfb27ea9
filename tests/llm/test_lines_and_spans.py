"""Line deduplication and personal data against direct definitions."""

import hashlib
import random
import re

import duckdb
from documents import odd_texts, table, words

from biotope.llm.line_dedup import LINE_DEDUP_SQL, drop_repeated_lines, line_dedup_report
from biotope.llm.pii import find_spans, luhn, mod97, personal_data, personal_data_report, score

SPACE = " \t\n\x0b\x0c\r"


def test_lines(spark):
    rng = random.Random(4)
    pool = [" ".join(words(rng, 3)) for _ in range(8)] + ["short", "", "\t Éclair au café ", "éclair au café", "ÉCLAIR AU CAFÉ"]
    texts = ["\n".join(rng.choice([str.upper, str.lower, str])(rng.choice(pool)) + rng.choice(["", " ", "\r"]) for _ in range(rng.randint(1, 9)))
             for _ in range(40)] + [None, "", "\n\n", "\n".join(pool * 2000)]
    ids = [*range(38), 5, 5, None, 90, 91, 92]
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
    rows = [(2**63 if i is None else i, (t or "").split("\n")) for i, t in zip(ids, texts)]
    seen = {}
    for i, lines in rows:
        for k in map(key, lines):
            seen.setdefault(k, set()).add(i)
    want = ["\n".join(x for x in lines if len(k := key(x)) < 10 or len(seen[k]) < 2 or min(seen[k]) == i) for i, lines in rows]
    docs = table(spark, texts, ids=ids)
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted((str(r.doc_id), r.text, r.n_chars) for r in got.collect()) == sorted((str(i), t, len(t)) for i, t in zip(ids, want))


def test_line_report_equals_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{sf001}/documents.parquet'")
    report = line_dedup_report(spark, sf001)
    want = con.sql(LINE_DEDUP_SQL).select(*report.columns).fetchall()
    assert sorted(map(tuple, report.collect())) == sorted(want)


#: Simple forms of the patterns; the job's own are written to run in linear time.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_spans():
    """Random strings of the characters that patterns are made of; nothing here is a person's."""
    rng = random.Random(5)
    digits = lambda s: re.sub("[^0-9]", "", s)
    fits = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
            "card": lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)), "phone": lambda s: 8 <= len(digits(s)) <= 15}
    for _ in range(4000):
        text = "".join(rng.choice(["1", "0", "4111 1111", "255", ".", "-", " ", "+", "@", "a", "a.b", "(", "é"]) for _ in range(rng.randint(0, 30)))
        want = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if fits[k](m[0])]
        assert [s for s in find_spans(text) if s[0] != "iban"] == want, text


def test_checksums():
    """Numbers from the standards' own examples."""
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")
    assert find_spans("IBAN GB82 WEST 1234 5698 7654 32.")[-1] == ("iban", 5, 32)


def test_account_numbers_among_capitals():
    """Numbers end at their country's length, whatever follows. They are the standard's examples, not a person's."""
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"
    for text in (f"IBAN {german} BIC COBADEFFXXX", f"{german} 2024", f"{german} 100 EUR", f"{german} {british} {norwegian} 15 USD",
                 f"REF AB12 {british} X", f"DE12 {norwegian} {german} {german}"):
        want = sorted((m.start(), m.end()) for x in (german, british, norwegian) for m in re.finditer(x, text))
        assert [s[1:] for s in find_spans(text) if s[0] == "iban"] == want, text
    assert not [s for s in find_spans("DE89370400440532013000123") if s[0] == "iban"]


def test_personal_data_rows(spark):
    texts, ids = odd_texts(random.Random(6))
    texts[0] = "Write to é.a@b.example, visa 4111 1111 1111 1111; " + "1" * 30_000 + "@" * 1000
    got = personal_data(table(spark, texts, ids=ids)).collect()
    assert len(got) == len(texts)
    found = [[(s.kind, s.start, s.end) for s in r.spans] for r in got if r.spans]
    assert found == [[("email", 10, 22), ("card", 29, 48)]]
    assert all(0.8 < s.score <= 1 for r in got for s in r.spans)


def test_personal_data_report(spark, sf001):
    """Counts, digest and scores against the plain patterns, over whole texts."""
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    digits = lambda s: re.sub("[^0-9]", "", s)
    fits = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
            "card": lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)), "phone": lambda s: 8 <= len(digits(s)) <= 15}
    report = personal_data_report(spark, sf001).collect()
    assert sorted(r.doc_id for r in report) == sorted(texts)
    for r in report:
        text = texts[r.doc_id]
        spans = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if fits[k](m[0])]
        listed = ["%s:%d:%d" % s for s in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in PLAIN]
        found = [s.split(":") for s in r.spans.split(",") if s]
        assert [":".join(s) for s in found if s[0] != "iban"] == listed
        assert r.scores == [score(text, k, int(a)) for k, a, _ in found]
    assert sum(len(r.scores) for r in report) > 20


def test_empty_tables(spark):
    empty = table(spark, [])
    assert drop_repeated_lines(empty).collect() == [] and personal_data(empty).collect() == []
