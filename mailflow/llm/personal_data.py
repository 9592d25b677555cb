"""Finding personal data in texts by anchors and local parsers.

One pass of an Aho-Corasick automaton finds the characters and words that
every kind of personal data has: at-signs, plus signs, digits, address schemes
and cues such as "IBAN" or "password". From each anchor a small parser reads
to both sides as far as the value goes and checks it, so the rest of the text
is never looked at twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.tables import read_table, slices, table_id, task_id

BASE_KINDS = ("email", "ip", "card", "phone")
CUED_KINDS = ("link", "account", "secret")
KINDS = BASE_KINDS + CUED_KINDS
ANCHORS = {
    "email": ["@"],
    "phone": ["+"],
    "digit": list("0123456789"),
    "link": ["://"],
    "iban": ["iban"],
    "account": ["account", "acct", "social security", "ssn", "passport"],
    "secret": ["password", "passwd", "secret", "token", "api key", "api_key", "apikey"],
}
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
DIGITS = re.compile(r"[0-9]++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
SPACED = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A link tells of a person if it holds a user name.
LINK = re.compile(r"://(?:[^\s/@\"'<>]{1,200}@[^\s\"'<>]+|[^\s\"'<>/]+/(?:[^\s\"'<>/]+/)*?(?:~|@|users?/|in/|profiles?/)[^\s\"'<>]+)")
IBAN = re.compile(r"[\s:=#]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", re.IGNORECASE)
NUMBER = re.compile(r"(?: (?:no|nr|number)\b\.?)?[\s:=#]{0,4}([0-9](?:[ -]?[0-9]){5,16})(?![A-Za-z0-9])", re.IGNORECASE)
SECRET = re.compile(r"\s{0,3}[:=]\s{0,3}(?:\"([^\"\s]{6,})\"|'([^'\s]{6,})'|([^\s\"']{6,}))")


def anchor_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, anchors in ANCHORS.items():
        for anchor in anchors:
            found.add_word(anchor, (kind, len(anchor)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes_iban(account: str) -> bool:
    """The checksum of international account numbers: letters count from ten, and the remainder by 97 is one."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def personal_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all personal data in ``text``, in code points, ordered by start and kind.

    Values of one kind don't overlap: the search for the next one goes on
    where the last one ended, also if that one failed its check.
    """
    spans: list[tuple[int, int, str]] = []
    done = dict.fromkeys((*KINDS, "digit"), 0)

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans.append((start, end, kind))

    for last, (cue, size) in anchors.iter(text.encode().lower().decode()):
        start, end = last + 1 - size, last + 1
        if cue == "digit":
            if start >= done["ip"]:
                if found := DOTTED.match(text, start):
                    add("ip", *found.span(), all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in found[0].split(".")))
                else:
                    done["ip"] = DIGITS.match(text, start).end()
            if start >= done["card"] and (found := SPACED.match(text, start)):
                digits = found[0].replace(" ", "").replace("-", "")
                add("card", *found.span(), 14 <= len(digits) <= 19 and passes_luhn(digits))
        elif cue == "email":
            if found := DOMAIN.match(text, end):
                while start > done["email"] and text[start - 1] in LOCAL_PART:
                    start -= 1
                if start < last:
                    add("email", start, found.end())
        elif cue == "phone":
            if found := PHONE.match(text, start):
                add("phone", *found.span(), 10 <= sum(c.isdigit() for c in found[0]) <= 15)
        elif cue == "link":
            if start >= done["link"] and (found := LINK.match(text, start)):
                while start > done["link"] and text[start - 1] in SCHEME:
                    start -= 1
                add("link", start, start + len(text[start : found.end()].rstrip(".,;:!?)")))
        elif cue == "iban":
            if start >= done["account"] and (found := IBAN.match(text, end)):
                add("account", *found.span(1), passes_iban(found[1].replace(" ", "")))
        elif cue == "account":
            if start >= done["account"] and (found := NUMBER.match(text, end)):
                add("account", *found.span(1))
        elif start >= done["secret"] and (found := SECRET.match(text, end)):
            add("secret", *found.span(found.lastindex))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs``.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``:
    the number of mail addresses, network addresses, card and phone numbers,
    a digest of where these stand, and the places of everything found,
    which also includes links with a user name, account numbers and secrets
    after a cue word. ``spans`` is a comma-joined list of ``kind:start:end`` in
    characters, end exclusive. A null text is empty; an empty one has no
    spans; repeated rows get equal results; other columns are ignored.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = anchor_automaton()
        for batch in slices(batches, "text"):
            found = [personal_spans(text, anchors) for text in batch["text"]]
            base = [[span for span in spans if span[2] in BASE_KINDS] for spans in found]
            counts = {f"n_{kind}": [sum(span[2] == kind for span in spans) for spans in base] for kind in BASE_KINDS}
            digests = [sha256(_listed(spans).encode()).hexdigest() for spans in base]
            yield pd.DataFrame({"doc_id": batch["doc_id"], **counts, "base_sha256": digests, "spans": [_listed(spans) for spans in found]})

    source = docs.select(task_id("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    found = source.mapInPandas(rows, f"doc_id long, {counts}, base_sha256 string, spans string")
    return found.withColumn("doc_id", table_id("doc_id"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
