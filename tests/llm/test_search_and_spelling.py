"""Spelling variants, personal data and ranked search against plain statements of their rules.

All texts, addresses and numbers are made up for these tests.
"""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailflow.llm import lexical_search, personal_data, spellings

DOCS = "doc_id long, text string, word string, n long, rank int, block string"


def invented_docs(spark, texts):
    """Documents with extra columns whose names clash with those of the operators."""
    rows = [(None if i == 4 else 2**60 + i, text, "w", i, i, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def misspelt_texts():
    draw = random.Random(5)
    words = ["river", "rivers", "garden", "gardens", "Straße", "élève", "lantern", "bannana", "banana", "aaaaa", "aaaaaaaaa"]
    texts = [None, "", "!?", "12 34"]
    for _ in range(120):
        text = []
        for _ in range(draw.randrange(1, 60)):
            word = draw.choice(words)
            if draw.random() < 0.3:
                at = draw.randrange(len(word))
                word = word[:at] + draw.choice(["", "e", "ñ", word[at] * 2]) + word[at + 1 :]
            text.append(draw.choice([word, word.upper(), word.capitalize()]))
        texts.append(" ".join(text))
    return [*texts, texts[-1], "river " * 30_000]


def near(a, b):
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("crowded", [spellings.CROWDED, 3])
def test_spelling_variants_match_brute_force(spark, monkeypatch, crowded):
    split = spellings.split_crowded
    monkeypatch.setattr(spellings, "split_crowded", lambda rows: split(rows, crowded))
    texts = misspelt_texts()
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text)
    uses = Counter(word for text in texts if text for word in re.findall("[a-zÀ-ÿ]+", lower(text)))
    words = {word: n for word, n in uses.items() if len(word) >= 5 and n >= 3}
    close = {word: [other for other in words if near(word, other)] for word in words}
    best = {word: min(others, key=lambda o: (-words[o], o)) for word, others in close.items() if others}
    form = {word: other for word, other in best.items() if words[other] >= 2 * words[word]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(close[w]), words.get(form.get(w))) for w, n in words.items()}
    found = spellings.spelling_variants(invented_docs(spark, texts))
    assert {tuple(row) for row in found.collect()} == expected
    assert len(form) > 20 and found.count() == len(expected)


def test_spelling_variants_of_nothing(spark):
    assert spellings.spelling_variants(invented_docs(spark, [None, "", "few words"])).isEmpty()
    assert spellings.spelling_variants(spark.createDataFrame([], DOCS)).isEmpty()


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The four basic kinds by one regular expression each."""
    spans = []
    for kind, pattern in PATTERNS.items():
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            doubled = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, found[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and doubled % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if valid:
                spans.append((found.start(), found.end(), kind))
    return sorted(spans, key=lambda span: (span[0], list(PATTERNS).index(span[2])))


def test_personal_data_matches_plain_expressions():
    draw = random.Random(1)
    parts = ["1", "23", "0", "45", "@", ".", ".", "-", " ", "+", "(", "a", "É", "b.c", "4000000000000002", "\n", "256"]
    anchors, found = personal_data.anchor_automaton(), 0
    for _ in range(40_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(1, 22)))
        spans = [span for span in personal_data.personal_spans(text, anchors) if span[2] in personal_data.BASE_KINDS]
        assert spans == plain_spans(text), text
        found += bool(spans)
    assert found > 5_000


@pytest.mark.parametrize("text", ["1" * 200_000, "1." * 100_000, "+1" + " " * 200_000, "@a" * 100_000, "a@" + "b" * 200_000, "://a/" + "b/" * 50_000])
def test_personal_data_in_long_runs_takes_linear_time(text):
    personal_data.personal_spans(text, personal_data.anchor_automaton())


def test_cues_lead_to_accounts_links_and_secrets():
    found = lambda text: [text[a:b] for a, b, _ in personal_data.personal_spans(text, personal_data.anchor_automaton())]
    assert found("IBAN DE89 3704 0044 0532 0130 00, thanks") == ["DE89 3704 0044 0532 0130 00"]
    assert found("IBAN DE88 3704 0044 0532 0130 00") == []  # wrong checksum
    assert found("My account no. 12345678.") == ["12345678"]
    assert found("See https://social.example/~ann/cv.") == ["https://social.example/~ann/cv"]
    assert found("See https://news.example/today") == []
    assert found('TOKEN = "MADEUP123456"!!') == ["MADEUP123456"]
    assert found("a token of thanks, a secret garden") == []


def test_personal_data_of_odd_rows(spark):
    rows = personal_data.find_personal_data(invented_docs(spark, [None, "", "a@b.c", "é a@b.c +1 (555) 010-9999", "10.0.0.1"])).collect()
    by_id = {row.doc_id: row for row in rows}
    assert by_id[2**60].spans == by_id[2**60 + 1].spans == ""
    assert by_id[2**60 + 3].spans == "email:2:7,phone:8:25"
    assert by_id[2**60 + 3].n_phone == 1 and by_id[None].n_ip == 1
    assert personal_data.find_personal_data(spark.createDataFrame([], DOCS)).isEmpty()


def searched_texts():
    draw = random.Random(9)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "né", "ro") for b in ("", "s", "ta", "Ve", "77")]
    weighted = [word for i, word in enumerate(words) for _ in range(1 + 60 // (i + 1))]
    prose = lambda n: " ".join(draw.choice(weighted) for _ in range(n))
    texts = [None, "", "...", prose(3), prose(30)] + [prose(draw.randrange(1, 80)) for _ in range(400)]
    return texts + [texts[7]] * 30 + [prose(20_000)], [prose(n) for n in (1, 2, 8, 30, 30, 60)]


def test_ranked_documents_match_brute_force(spark, monkeypatch):
    texts, queries = searched_texts()
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or "")))
    docs = {None if i == 4 else 2**60 + i: terms(text) for i, text in enumerate(texts) if terms(text)}
    total, holders = sum(sum(c.values()) for c in docs.values()), Counter(t for c in docs.values() for t in c)
    weight = lambda term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[term] + 1)))
    expected = set()
    for item, query in enumerate(queries):
        scores = []
        for doc_id, uses in docs.items():
            measure = 75 + 25 * sum(uses.values()) * len(docs) // total
            score = sum(n * weight(t) * (10**9 * uses[t] // (1000 * uses[t] + 12 * measure)) for t, n in terms(query).items() if t in uses)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        expected |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:20], start=1)}
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 4)
    found = lexical_search.rank_documents(
        invented_docs(spark, texts), spark.createDataFrame([*enumerate(queries), (9, None), (10, "unseen")], "item_id long, text string")
    )
    assert {tuple(row) for row in found.select("item_id", "rank", "doc_id", "score").collect()} == expected


def test_ranked_documents_of_nothing(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(spark.createDataFrame([], DOCS), items).isEmpty()
    assert lexical_search.rank_documents(invented_docs(spark, ["a b"]), items.where(F.lit(False))).isEmpty()
