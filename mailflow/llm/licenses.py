"""Scanning texts for licence notices with ordered signature rules.

A rule is a regular expression with a keyword, a label and a priority. Texts
without any keyword are only counted. In the others, the rules whose keyword
occurs are matched against the words of the text. Where detections overlap,
one that lies inside another of the same or a higher priority is suppressed,
so "GNU Lesser General Public License" is not also a plain "General Public
License". Everything is a projection of SQL functions; no row is shuffled.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.tables import read_table

# Phrases whose every occurrence is reported, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licence families: label, keyword, the words of its name, and the versions it appeared in.
FAMILIES = [
    ("gpl", "general public", "gnu general public licen[sc]e", ("1", "2", "3")),
    ("lgpl", "general public", "gnu (?:lesser|library) general public licen[sc]e", ("2", "2 1", "3")),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", ("1", "3")),
    ("gfdl", "documentation licen", "gnu free documentation licen[sc]e", ("1 1", "1 2", "1 3")),
    ("apache", "apache", "apache (?:software )?licen[sc]e", ("1 0", "1 1", "2 0")),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", "eclipse public licen[sc]e", ("1 0", "2 0")),
    ("cddl", "common development", "common development and distribution licen[sc]e", ("1 0", "1 1")),
    ("cpl", "common public", "common public licen[sc]e", ("0 5", "1 0")),
    ("eupl", "european union", "european union public licen[sc]e", ("1 0", "1 1", "1 2")),
    ("osl", "open software", "open software licen[sc]e", ("1 0", "2 0", "2 1", "3 0")),
    ("afl", "academic free", "academic free licen[sc]e", ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("artistic", "artistic", "artistic licen[sc]e", ("1 0", "2 0")),
    ("boost", "boost", "boost software licen[sc]e", ("1 0",)),
    ("zpl", "zope", "zope public licen[sc]e", ("1 1", "2 0", "2 1")),
    ("psf", "python", "python software foundation licen[sc]e", ("2",)),
    ("php", "php", "php licen[sc]e", ("3 0", "3 01")),
    ("ofl", "open font", "(?:sil )?open font licen[sc]e", ("1 0", "1 1")),
    ("mspl", "microsoft", "microsoft public licen[sc]e", ()),
    ("msrl", "microsoft", "microsoft reciprocal licen[sc]e", ()),
    ("isc", "isc", "isc licen[sc]e", ()),
    ("mit", "mit", "mit licen[sc]e", ()),
    ("zlib", "zlib", "zlib (?:libpng )?licen[sc]e", ()),
    ("wtfpl", "what the fuck", "do what the fuck you want to public licen[sc]e", ("1", "2")),
    ("unlicense", "unlicense", "the unlicense", ()),
    ("bsd", "bsd", "(?:new |modified |simplified )?bsd licen[sc]e", ()),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd licen[sc]e", ()),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd licen[sc]e", ()),
    ("odbl", "open database", "open database licen[sc]e", ("1 0",)),
    ("cc0", "cc0", "cc0", ("1 0",)),
]
# How a notice words its version: "version 2.0", "v2", "2.0 or later".
VERSION_FORMS = ("{name} version {version}", "{name} v{version}", "{name} {version}", "version {version} of the {name}")
# Creative Commons terms, in short and in words.
CC_TERMS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?derivat(?:ive|e)s?(?: works)?",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?derivat(?:ive|e)s?(?: works)?",
}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
# Sentences of licence texts that stand without the licence's name.
TEXT_SIGNATURES = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"),
    ("public-domain", "public domain", "(?:released into|dedicated to|placed in) the public domain"),
    ("proprietary", "all rights reserved", "all rights reserved"),
]


def signature_rules() -> list[tuple[str, str, str, int]]:
    """All rules as ``(keyword, expression, label, priority)``; a higher priority is more specific."""
    rules = []
    for label, keyword, name, versions in FAMILIES:
        rules.append((keyword, name, label, 1))
        for version in versions:
            exact = f"{label}-{version.replace(' ', '.')}"
            for form in VERSION_FORMS:
                rules.append((keyword, form.format(name=name, version=version), exact, 2))
            rules.append((keyword, f"{name} (?:version |v)?{version} or (?:any )?later", f"{exact}+", 3))
    for short, words in CC_TERMS.items():
        label = "cc-" + short.replace(" ", "-")
        rules.append(("cc by", f"cc {short}", label, 1))
        rules.append(("creative commons", f"creative commons {words}", label, 1))
        for version in CC_VERSIONS:
            exact = f"{label}-{version.replace(' ', '.')}"
            rules.append(("cc by", f"cc {short} {version}", exact, 2))
            rules.append(("creative commons", f"creative commons {words} (?:international |unported )?(?:licen[sc]e )?{version}", exact, 2))
    rules += [(keyword, sentence, label, 1) for label, keyword, sentence in TEXT_SIGNATURES]
    return rules


HINTS = ("licen", "creative", "permission", "redistribution", "domain", "reserved")
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _places(words: Column, expression: Column) -> Column:
    """``start, end`` of every match of an expression, as characters of the spaced words."""
    pattern = F.concat(F.lit("(?s)\\G(.*?)( "), expression, F.lit("(?= ))"))
    sizes = F.arrays_zip(
        F.transform(F.regexp_extract_all(words, pattern, F.lit(1)), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(words, pattern, F.lit(2)), F.length).alias("match"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
    place = lambda at, size: F.struct((at + size["gap"]).cast("int").alias("start"), (at + size["gap"] + size["match"]).cast("int").alias("end"))
    return F.aggregate(
        sizes,
        start,
        lambda so_far, size: F.struct(
            (so_far["at"] + size["gap"] + size["match"]).cast("int").alias("at"),
            F.concat(so_far["found"], F.array(place(so_far["at"], size))).alias("found"),
        ),
        lambda so_far: so_far["found"],
    )


def _joined(labels: Column) -> Column:
    return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices of every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters after
    lower-casing A-Z. Returns ``doc_id, n_words``, the number of base phrases
    (``n_base``), the first and last word at which one starts (null without
    any), their labels, the labels of all detections that are not suppressed
    together with the base ones, a score and the detections themselves. The
    score is 0 without a detection and nears 1 as detections grow more
    specific. A null text is empty; repeated rows get equal results.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rules = signature_rules()
    # Every rule and phrase needs one of these words; the test runs on all text, so it is a plain search.
    lower = F.lower(text)
    hinted = reduce(lambda a, b: a | b, [F.contains(lower, F.lit(word)) for word in HINTS])
    hinted |= F.contains(lower, F.lit("cc")) & lower.rlike(f"cc(?:0|{GAP}by)")
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.translate(text, UPPER, LOWER), GAP, " "), F.lit(" "))
    gated = docs.select(
        F.col("doc_id").cast("long"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(hinted, F.regexp_replace(spaced, "^ +", " ")).alias("words"),
    )
    fields = ("keyword", "expression", "label", "priority")
    listed = json.dumps([dict(zip(fields, rule, strict=True)) for rule in rules])
    table = F.from_json(F.lit(listed), "array<struct<keyword:string,expression:string,label:string,priority:int>>")
    words = F.col("words")
    gate = F.filter(table, lambda rule: F.contains(words, rule["keyword"]))
    active = F.filter(gate, lambda rule: F.regexp_like(words, F.concat(F.lit(" "), rule["expression"], F.lit(" "))))
    detected = F.flatten(
        F.transform(
            active,
            lambda rule: F.transform(
                _places(words, rule["expression"]),
                lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label")),
            ),
        )
    )
    phrases = F.array(*[F.struct(F.lit(phrase).alias("phrase"), F.lit(label).alias("label")) for phrase, label in BASE_PHRASES.items()])
    present = F.filter(phrases, lambda p: F.contains(words, F.concat(F.lit(" "), p["phrase"], F.lit(" "))))
    base = F.flatten(F.transform(present, lambda p: _labelled(_places(words, p["phrase"]), p["label"])))
    found = gated.withColumn("detected", F.array_distinct(detected)).withColumn("base", F.array_sort(base))
    covers = lambda big, small: (
        (big["start"] <= small["start"]) & (big["end"] >= small["end"]) & (big["priority"] >= small["priority"])
        & ((big["end"] - big["start"] > small["end"] - small["start"]) | (big["priority"] > small["priority"]))
    )
    kept = F.filter("detected", lambda small: ~F.exists("detected", lambda big: covers(big, small)))
    # A word's number is the number of spaces before it, less the leading one.
    number = lambda place: F.length(F.regexp_replace(words.substr(F.lit(1), place["start"]), "[^ ]+", "")).cast("long")
    none = F.array().cast("array<string>")
    result = found.withColumn("kept", kept)
    base_labels = F.coalesce(F.transform("base", lambda b: b["label"]), none)
    labels = F.concat(base_labels, F.coalesce(F.transform("kept", lambda d: d["label"]), none))
    weight = F.aggregate(F.coalesce(F.transform("kept", lambda d: d["priority"].cast("double")), F.array().cast("array<double>")), F.lit(0.0), lambda a, b: a + b)
    return result.select(
        "doc_id",
        "n_words",
        F.greatest(F.coalesce(F.size("base"), F.lit(0)), F.lit(0)).cast("long").alias("n_base"),
        F.when(F.size("base") > 0, number(F.col("base")[0])).alias("first_word"),
        F.when(F.size("base") > 0, number(F.element_at("base", -1))).alias("last_word"),
        _joined(base_labels).alias("base_labels"),
        _joined(labels).alias("labels"),
        (1 - F.exp(-weight)).alias("score"),
    )


def _labelled(places: Column, label: Column) -> Column:
    return F.transform(places, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), label.alias("label")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_notices(read_table(spark, tables_dir, "documents"))
