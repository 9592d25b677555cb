"""Document jobs against brute force on small rows that the tests invent, odd ones included."""

import hashlib
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailflow.llm import decontaminate, language, licenses, packing, perplexity, repeats, sharding, simhash
from mailflow.llm.tables import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, runs string, carry0 int"


def made_up_texts(seed=3, count=60):
    """Invented prose with copies, near copies, shared passages, odd characters and empty texts."""
    draw = random.Random(seed)
    words = ["river", "stone", "Ünder", "light", "a", "of", "naïve", "corner", "7", "walks", "—", "green", "paper", "soon"]
    prose = lambda n: " ".join(draw.choice(words) + draw.choice(["", "", ",", "."]) for _ in range(n))
    passage, texts = prose(60), [None, "", " \n", "one", "x" * 450]
    while len(texts) < count:
        kind = draw.randrange(5)
        if kind == 0 and texts[-1]:
            texts.append(texts[-1])
        elif kind == 1 and texts[-1]:
            texts.append(texts[-1] + " tail")
        elif kind == 2:
            texts.append(prose(draw.randrange(30)) + " " + passage + " " + prose(draw.randrange(30)))
        else:
            texts.append(prose(draw.randrange(1, 300)))
    return texts + [prose(20_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, None if i % 7 == 0 else "en", "hot" if i % 3 else None, "clash", None) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text for row in docs.collect()}


def test_repeats_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        raw = (texts[doc_id] or "").encode()
        gone = np.zeros(len(raw), bool)
        for start in range(len(raw) - repeats.LENGTH + 1):
            string = raw[start : start + repeats.LENGTH]
            if string in seen:
                gone[start : start + repeats.LENGTH] = True
            seen.add(string)
        kept = bytes(b for b, out in zip(raw, gone, strict=True) if not out)
        expected[doc_id] = (len(raw), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    cut = repeats.remove_repeats(docs, carry=("lang", "runs"))
    found = {r.doc_id: (r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in cut.collect()}
    assert found == expected
    assert sum(removed for _, removed, _ in found.values()) > 1000
    assert {r.runs for r in cut.collect()} == {"clash"}


def test_whole_characters_stay_readable(spark):
    text = "".join(random.Random(5).choices("éàüöñçêîôû", k=60))
    rows = spark.createDataFrame([(1, "a" + text), (2, "b" + text), (2, "b" + text), (None, text)], "doc_id long, text string")
    kept = [r.kept.decode() for r in repeats.remove_repeats(rows, whole_characters=True).collect()]
    assert sorted(kept) == sorted(["a" + text, "b", "b", text])


def test_fingerprints_and_groups_match_brute_force(docs, texts):
    def expected(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = {doc_id: expected(text) for doc_id, text in texts.items()}
    group = {doc_id: doc_id for doc_id in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 3 and group[a] < group[b]:
                    group[b], changed = group[a], True
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {d: (f"{p:016x}", group[d]) for d, p in prints.items()}


@pytest.mark.parametrize("parts", [2, 3, 4])
def test_every_allocation_finds_all_links(spark, monkeypatch, parts):
    draw = random.Random(parts)
    centre = draw.getrandbits(64)
    prints = {centre} | {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 6))) for _ in range(150)}
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "fingerprint long, class_id long")
    monkeypatch.setattr(simhash, "PART_CHOICES", (parts,))
    links = {tuple(sorted((r.a, r.b))) for r in simhash.fingerprint_links(rows, 3).collect()}
    ordered = sorted(prints)
    assert links == {(i, j) for j in range(len(ordered)) for i in range(j) if (ordered[i] ^ ordered[j]).bit_count() <= 3}


def test_packing_is_an_exact_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, tokenizer_file(packing.RANK_FILE)).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert list(own["start"]) == [0, *np.cumsum(own["length"])[:-1]] and own["length"].sum() == len(ids)
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
    assert set(pieces["doc_id"]) == set(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = int(own["length"].sum())
        assert list(own["offset"]) == [0, *np.cumsum(own["length"])[:-1]] and total <= 2048 and total & (total - 1) == 0


def test_shards_are_level_and_match_the_mixture(docs, texts):
    dealt = sharding.interleave_into_shards(docs, shards=7).toPandas()
    counts = dealt.groupby("shard").size()
    assert len(dealt) == len(texts) and counts.max() - counts.min() <= 1
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in dealt.groupby("shard"))
    per_source = dealt.fillna({"source": ""}).groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (per_source.max(axis=1) - per_source.min(axis=1) <= 2).all()
    assert all(r.size - 16 == len((texts[r.doc_id] or "").encode()) for r in dealt.rename(columns={"size": "size"}).itertuples(index=False))


def test_language_of_held_out_documents(spark):
    draw = random.Random(1)
    words = {"en": ["the", "house", "with", "thing", "water"], "de": ["das", "haus", "mit", "schön", "wasser"]}
    rows = [(i, " ".join(draw.choices(words[lang], k=draw.randrange(3, 40))), lang) for i in range(200) for lang in [draw.choice(["en", "de"])]]
    odd = [(900, None, "en"), (901, "", "en"), (902, "12 %% 34", "de"), (903, "wasser " * 30_000, None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(table, language.learn_languages(table)).collect()}
    held_out = [(i, lang) for i, _, lang in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert sum(found[i].lang_pred == lang for i, lang in held_out) >= 0.95 * len(held_out)
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_phrase_counts_match_longest_matches():
    model = language.LanguageModel({"x": b"abcabdabcd", "y": b"zzzz"})
    text, learned, phrases = "abdabcdqabcabzz", "abcabdabcd", 0
    while text:
        length = max((n for n in range(1, len(text) + 1) if text[:n] in learned), default=1)
        text, phrases = text[length:], phrases + 1
    assert model.phrases([b"abdabcdqabcabzz", b""])[0, 0] / model.bits[0] == pytest.approx(phrases)


def test_licence_phrases_match_brute_force(spark):
    # Invented notices.
    rows = [
        (1, "GNU Lesser General Public License, version 2.1 or later. MIT License; mit license"),
        (2, None),
        (3, "permit licensed CC BYE cc-by\nCC\nBY 4.0 und Ünlicensed"),
        (4, "The Apache License, Version 2.0. " * 3 + "word " * 5000 + "gnu general public license"),
        (5, "Creative Commons Attribution-ShareAlike 4.0"),
    ]
    found = {r.doc_id: r for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        hits = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for p in [phrase.split()] for i in range(len(words)) if words[i : i + len(p)] == p]
        row = found[doc_id]
        places = sorted(i for i, _ in hits) or [None]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(hits), places[0], places[-1])
        assert row.base_labels == ",".join(sorted({label for _, label in hits}))
    assert found[1].labels == "lgpl-2.1+,mit"
    assert found[5].labels == "cc-by-sa-4.0"


def test_leaks_with_other_values_but_not_with_inconsistent_ones(spark):
    # An invented question and re-worded copies of it.
    question = "If Anna walks 12 km in 3 hours and Anna rests, how far does Anna walk in 5 hours at that speed?"
    changed = "If Peter walks 14 miles in 2 days and Peter rests, how far does Peter walk in 9 days at that speed?"
    mixed = changed.replace("and Peter", "and Mary")
    rows = [(1, "Hello. " + question), (2, changed + " Yes."), (3, mixed), (4, None), (5, ""), (6, question[:40]), (7, question.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    found = {r.doc_id for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
    assert {1, 2} <= found and not found & {3, 4, 5, 6}
    assert decontaminate.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def leaks(spark, question, texts):
    """Places in ``texts`` where the question is found."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.benchmark_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string"))
    return {r.doc_id: r.place for r in found.collect()}


def test_leaks_with_other_names_at_sentence_starts(spark):
    # Invented questions and copies of them with other names.
    question = "Weng earns 12 dollars an hour for babysitting. Weng babysat 50 minutes yesterday. Weng spent 4 dollars on lunch. How much did Weng keep?"
    only_starts = "Weng earns 12 dollars an hour for babysitting. Weng babysat 50 minutes yesterday. Weng spent 4 dollars on lunch. How much is left?"
    texts = ["Well. " + question.replace("Weng", "Maria"), question.replace("Weng", "Maria", 2), "Maria earns money. How much is it?"]
    assert leaks(spark, question, texts) == {0: 1}
    assert leaks(spark, only_starts, [only_starts.replace("Weng", "Maria")]) == {0: 0}


def test_leaks_with_runs_of_numbers(spark):
    question = "Find the mean of 4, 8, 15, 16, 23, 42 and say how it differs from the median of the same six values when all are doubled."
    other = question.replace("15", "17").replace("42", "40")
    longer = question.replace("mean of", "mean value of")
    assert leaks(spark, question, ["So: " + question, other, longer, "Take 1, 2, 3, 4, 5, 6, 7, 8 and 9."]) == {0: 1, 1: 0, 2: 1}
    assert leaks(spark, "Find the mean of 4, 8, 15, 16, 23, 42.", ["Find the mean of 5, 8, 15, 16, 23, 42."]) == {0: 0}


def test_leaks_in_any_letter_case(spark):
    # An invented question.
    question = "If Anna and Ben walk 12 km with Carla in 3 hours, how far do Anna and Ben walk with Carla in 5 hours?"
    assert set(leaks(spark, question, [question.lower(), question.upper(), question.title(), "if anna and ben walk"])) == {0, 1, 2}


def test_quality_keeps_prose_and_drops_noise(spark):
    draw = random.Random(2)
    words = "the river runs under a stone bridge and people walk along its green bank every evening".split()
    rows = [(i, " ".join(draw.choices(words, k=80)), "en") for i in range(150)]
    noise = [(500, "%%$ q#x " * 60, "en"), (501, "stone|river|" * 40, "en"), (502, None, "en"), (503, "", None), (504, rows[0][1], None), (None, "%$", "xx")]
    docs = spark.createDataFrame(rows + noise + rows[:3], "doc_id long, text string, lang string").withColumn("gram", F.lit("x"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)] + [(500, 0, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    judged = perplexity.judge_quality(docs, labels).collect()
    kept = {r.doc_id for r in judged if r.keep}
    assert len(judged) == 156
    assert len(kept & set(range(150))) >= 145 and 504 in kept and not kept & {500, 501, 502, 503, None}
    untaught = perplexity.judge_quality(docs, labels.limit(0)).where("keep").select("doc_id").collect()
    assert {r.doc_id for r in untaught} == {r[0] for r in rows + noise} - {502, 503}


def test_quality_frees_the_counts_behind_its_model(spark):
    docs = spark.createDataFrame([(i, f"a river runs under bridge {i}", "en") for i in range(20)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    assert perplexity.judge_quality(docs, labels).count() == 20
    root = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    newest = max(root.glob("ngrams-*"), key=lambda folder: folder.stat().st_mtime)
    assert spark.read.option("recursiveFileLookup", True).parquet(str(newest)).count() == 0


def chance(corpus, order, gram):
    """Interpolated modified Kneser-Ney probability of the last word of ``gram``, straight from its definition."""
    if not gram:
        return 1 / (len({text[i] for text in corpus for i in range(max(1, order - 1), len(text))}) + 1)
    size, lead = len(gram), max(1, order - 1)
    found = lambda n: [tuple(text[i - n + 1 : i + 1]) for text in corpus for i in range(lead, len(text))]
    count = Counter(found(size)) if size == order else Counter(longer[1:] for longer in set(found(size + 1)))
    n = [max(1, sum(c == i for c in count.values())) for i in range(5)]
    y = n[1] / (n[1] + 2 * n[2])
    cut = [0] + [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.1), i - 0.1) for i in (1, 2, 3)]
    below = chance(corpus, order, gram[1:])
    same = [c for g, c in count.items() if g[:-1] == gram[:-1]]
    if not same:
        return below
    c = count[gram]
    return (c - cut[min(c, 3)]) / sum(same) + sum(cut[min(x, 3)] for x in same) / sum(same) * below


@pytest.mark.parametrize("order", [1, 2, 3])
def test_perplexity_matches_the_definition(spark, order):
    draw = random.Random(order)
    prose = lambda n, words: " ".join(draw.choices(words, k=n))
    trusted = [prose(draw.randrange(1, 30), "a b c d e f".split()) for _ in range(25)]
    texts = [prose(draw.randrange(1, 12), "a b c d x".split()) for _ in range(12)] + ["", " ", None]
    counts = perplexity.count_ngrams(spark.createDataFrame([("en", t) for t in trusted], "lang string, text string"), order)
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    found = {r.doc_id: r.perplexity for r in perplexity.perplexities(docs, perplexity.kneser_ney(counts, order), ["en"], order).collect()}
    lead = max(1, order - 1)
    framed = lambda text: ["<s>"] * lead + text.split() + ["</s>"]
    corpus = [framed(t) for t in trusted]
    for i, text in enumerate(texts):
        if not (text or "").strip():
            assert found[i] is None
            continue
        words = framed(text)
        logs = [np.log(chance(corpus, order, tuple(words[at - order + 1 : at + 1]))) for at in range(lead, len(words))]
        assert found[i] == pytest.approx(np.exp(-np.mean(logs)))


def test_a_word_that_names_its_language_has_its_own_ngrams():
    _, (_, single, double) = perplexity.ngrams(["en es en en", "es"], "en", 2)
    assert len(set(single.tolist())) == 4 and 0 not in single
    other = perplexity.ngrams(["en es en en"], "es", 2)[1]
    assert not set(single.tolist()) & set(other[1].tolist())


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where(F.lit(False)).withColumn("quality", F.lit(1)).withColumn("toxic", F.lit(0))
    assert repeats.remove_repeats(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file(packing.RANK_FILE)).count() == 0
    assert sharding.interleave_into_shards(none).count() == 0
    assert language.identify_languages(none, language.learn_languages(none)).count() == 0
    assert licenses.license_notices(none).count() == 0
    assert perplexity.judge_quality(none, none).count() == 0


def test_short_benchmark_items_are_found_inside_longer_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Ask them this: what is 12 + 7? Then go on."), (2, "Ask them this: what is 3 + 9? Then go on."), (3, "What is it?"), (4, "Paris"), (5, "We met in Berlin.")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(1, "What is 12 + 7?"), (2, "Berlin")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (5, 2)}


def test_large_ids_stay_whole_beside_a_null_id(spark):
    large = 2**60 + 1
    docs = spark.createDataFrame([(large, "one text"), (None, "another text"), (large + 1, None)], "doc_id long, text string").coalesce(1)
    expected = {large, None, large + 1}
    assert {r.doc_id for r in repeats.remove_repeats(docs).collect()} == expected
    assert {r.doc_id for r in simhash.near_duplicate_groups(docs).collect()} == expected
    assert {r.doc_id for r in packing.pack_documents(docs, tokenizer_file(packing.RANK_FILE)).collect()} == expected


def test_encoder_takes_long_white_space_and_text_end_markers():
    with open(tokenizer_file(packing.RANK_FILE), "rb") as file:
        encoder = packing.Encoder(file.read())
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for text in (" " * 1_000_000 + "a", "a" + "\n" * 9_000 + "b", "x" + " " * 9_000, " " * 9_000 + "<|endoftext|> b", "a<|endoftext|>  b<|endof"):
        assert encoder.encode(text) == plain.encode(text, add_special_tokens=False).ids
