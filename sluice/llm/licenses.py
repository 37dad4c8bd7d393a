"""License scans: which licenses a text names, and where.

Some rules know a license by its own text or by its SPDX identifier. Besides, every license family
has a few hand-written name patterns, and every way of naming a license is a template around them;
together they make several hundred ordered rules. A text is only looked at if it speaks of licenses
at all, and a rule only runs if its keywords occur. Of overlapping detections, those inside a longer
one, or equal to one of higher priority, are suppressed. Rules without a label find what is no
license, such as a denied one, and suppress what lies inside.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import lower_ascii

# Words are runs of digits, ASCII letters and all other non-ASCII characters.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_GRANTED_UNDER = ("(?:released|(?:re)?distributed|(?:re)?distribute it|modify it|published|available|provided) "
                  "under")
# No rule can match a lower-case text without one of these, or without being granted under something.
_MARKS = ("licens", "licenc", "spdx", "permission", "permitted", "unencumbered", "whatever", "liable", "neighboring",
          "gpl-", "apache-", "mpl-", "bsd-", "cc0-", "cc-by-", "epl-", "eupl-", "cddl-", "artistic-", "afl-", "osl-", "zpl-",
          "bsl-", "ecl-")
_GRANTED = _GRANTED_UNDER.replace(" ", r"[^0-9a-z\x{80}-\x{10FFFF}]+")

#: Phrases that are always reported, wherever they stand, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and patterns of a license's name, on lower-case words parted by single spaces.
FAMILIES = [
    ("0bsd", "0bsd", "zero clause bsd"),
    ("afl", "afl", "academic free"),
    ("agpl", "agpl(?:v?3)?", "affero general public", "gnu affero general public"),
    ("apache", "apache", "apache software", "asl"),
    ("apsl", "apsl", "apple public source"),
    ("artistic", "artistic", "perl artistic"),
    ("beerware", "beerware", "beer ware"),
    ("bsd", "bsd", "[234] clause bsd", "bsd [234] clause", "(?:new|modified|simplified) bsd"),
    ("bsl", "bsl", "boost", "boost software"),
    ("busl", "busl", "business source"),
    ("cc-by", "cc by", "creative commons attribution"),
    ("cc-by-nc", "cc by nc", "creative commons attribution non ?commercial"),
    ("cc-by-sa", "cc by sa", "creative commons attribution share ?alike"),
    ("cc0", "cc0", "creative commons zero"),
    ("cddl", "cddl", "common development and distribution"),
    ("cecill", "cecill(?: [bc])?"),
    ("cpl", "cpl", "common public"),
    ("ecl", "ecl", "educational community"),
    ("epl", "epl", "eclipse public"),
    ("eupl", "eupl", "european union public"),
    ("gfdl", "gfdl", "(?:gnu )?free documentation"),
    ("gpl", "gpl(?:v?[123])?", "(?:gnu )?general public", "gnu gpl"),
    ("isc", "isc", "internet systems consortium"),
    ("lgpl", "lgpl(?:v?[23])?", "(?:gnu )?(?:lesser|library) general public"),
    ("lppl", "lppl", "latex project public"),
    ("mit", "mit", "expat", "x11"),
    ("mpl", "mpl", "mozilla public"),
    ("ms-pl", "ms pl", "microsoft public"),
    ("ncsa", "ncsa", "university of illinois"),
    ("odbl", "odbl", "open database"),
    ("ofl", "ofl", "(?:sil )?open font"),
    ("osl", "osl", "open software"),
    ("php", "php"),
    ("postgresql", "postgresql"),
    ("psf", "psf", "python software foundation"),
    ("sspl", "sspl", "server side public"),
    ("unlicense", "unlicen[cs]e"),
    ("wtfpl", "wtfpl", "do what the fuck you want to public"),
    ("zlib", "zlib", "zlib libpng"),
    ("zpl", "zpl", "zope public"),
]

#: Label, two keywords and a pattern for texts and notices that belong to one license.
SIGNATURES = [
    ("mit", "permission", "obtaining", "permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files"),
    ("ncsa", "permission", "obtaining", "permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files the software to deal with the software without restriction"),
    ("bsl", "permission", "organization", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("bsd", "permitted", "redistribution", "redistribution and use in source and binary forms with or without modification "
     "(?:are|is) permitted"),
    ("bsd", "endorse", "permission", "may be used to endorse or promote products derived from this software without specific "
     "prior written permission"),
    ("isc", "permission", "fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or "
     "without fee is hereby granted"),
    ("hpnd", "permission", "fee", "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its "
     "documentation for any purpose (?:and )?(?:is hereby granted )?without fee"),
    ("postgresql", "permission", "agreement", "permission to use copy modify and distribute this software and its documentation "
     "for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "liable", "authors", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", "free", "free and unencumbered software released into the public domain"),
    ("beerware", "whatever", "stuff", "you can do whatever you want with this stuff"),
    ("cc0", "neighboring", "related", "waived all copyright and related or neighboring rights"),
    ("apache", "licen", "compliance", "you may not use this file except in compliance with the licen[cs]e"),
    ("mpl", "licen", "mozilla", "source code form is subject to the terms of the mozilla public licen[cs]e(?: v? ?[0-9]+)*"),
    ("gpl", "licen", "verbatim", "everyone is permitted to copy and distribute verbatim copies of this licen[cs]e document"),
]

#: Label and pattern of SPDX identifiers, which stand for a license wherever they are.
IDENTIFIERS = [
    ("gpl", "gpl [123] 0(?: only| or later)?"), ("lgpl", "lgpl [23] [01](?: only| or later)?"),
    ("agpl", "agpl [13] 0(?: only| or later)?"), ("apache", "apache [12] [01]"), ("mpl", "mpl [12] [01]"),
    ("bsd", "bsd [234] clause"), ("cc0", "cc0 1 0"), ("cc-by", "cc by(?: nd)? [1234] [05]"),
    ("cc-by-sa", "cc by sa [1234] [05]"), ("cc-by-nc", "cc by nc(?: nd| sa)? [1234] [05]"), ("epl", "epl [12] 0"),
    ("eupl", "eupl 1 [012]"), ("cddl", "cddl 1 [01]"), ("artistic", "artistic [12] 0"), ("afl", "afl [123] [012]"),
    ("osl", "osl [123] [01]"), ("zpl", "zpl [12] [01]"), ("bsl", "bsl 1 0"), ("ecl", "ecl [12] 0"),
]

#: Licenses that are none for texts or programs, and words that deny one.
OTHER_LICENSES = ["driver", "drivers", "driving", "fishing", "hunting", "marriage", "liquor", "business", "medical",
                  "nursing", "teaching", "pilot"]
DENIALS = ["not", "never", "no longer", "isn t", "aren t"]
_DENIED_UNDER = "(?:be )?(?:dual )?(?:licensed|released|distributed|published|available|provided) under"

#: Two keywords and a pattern for what only looks like a license.
NO_LICENSES = [(word, "licen", f"{word}(?: s)? licen[cs]es?(?: [a-z0-9]+)?") for word in OTHER_LICENSES] + [
    (denial.split()[0], "under", f"{denial} {_DENIED_UNDER}{what}") for denial in DENIALS for what in
    ("(?: [a-z0-9]+){1,6}? licen[cs]e", "(?: the)?(?: terms of)?(?: the)?(?: gnu)? [a-z0-9]+")]

#: Ways of naming a license around its NAME: keyword, pattern, and how sure the finding is.
TEMPLATES = [
    ("spdx", "spdx license identifier NAME(?: [0-9]+)*(?: only| or later)?(?: with(?: [a-z0-9]+){1,4}? exception(?: [0-9]+)*)?", 1.0),
    ("spdx", "(?<= spdx license identifier [a-z0-9 ]{1,80} (?:or|and) )NAME(?: [0-9]+)*(?: only| or later)?", 1.0),
    ("licensed", "(?:dual )?licensed (?:to you )?under (?:the )?(?:terms of the )?NAME(?: licen[cs]e)?", 0.9),
    ("under", _GRANTED_UNDER + " (?:the )?(?:terms of the )?NAME(?: licen[cs]e)?", 0.8),
    ("version", "NAME licen[cs]e version [0-9]+(?: [0-9]+)*", 0.8),
    ("licen", "licen[cs]e NAME(?: [0-9]+)*", 0.6),
    ("licen", "NAME licen[cs]e", 0.5),
]


def _keyword(name: str) -> str:
    """The longest word that every match of a name pattern holds."""
    fixed = re.sub(r"\(\?:[^)]*\)\??|\[[^]]*\]|.\?", " ", name)
    return max(re.findall("[a-z0-9]+", fixed), key=len)


def rules() -> list[tuple[str, str, str, str, int, float]]:
    """Keywords (of template and name), regex, label, priority and sureness, in order of priority."""
    made = [(*rule, "", 0.0) for rule in NO_LICENSES]
    made += [(one, other, pattern, label, 0.95) for label, one, other, pattern in SIGNATURES]
    made += [(keyword, _keyword(name), pattern.replace("NAME", name), label, sure)
             for keyword, pattern, sure in TEMPLATES
             for label, *names in FAMILIES for name in names]
    made += [(pattern.split()[0], pattern.split()[0], pattern, label, 0.7) for label, pattern in IDENTIFIERS]
    return [(a, b, f"(?<= ){regex}(?= )", label, len(made) - i, sure)
            for i, (a, b, regex, label, sure) in enumerate(made)]


def _speaks_of_licenses(text: Column) -> Column:
    """Whether any rule could match; searches for fixed strings are far cheaper than one pattern of them all."""
    lowered = F.lower(text)
    speaks = F.contains(lowered, F.lit("under")) & lowered.rlike(_GRANTED)
    for mark in reversed(_MARKS):
        speaks = F.contains(lowered, F.lit(mark)) | speaks
    return speaks


def _places(words: Column, regex: Column) -> Column:
    """(start, end) in words of each match of ``regex``; ``words`` has a space around each word."""
    # Characters that cannot stand in a word mark where matches begin and end.
    marked = F.split(F.regexp_replace(words, regex, F.lit("\x01$0\x02")), " ")
    at = lambda test: F.filter(F.transform(marked, lambda w, i: F.when(test(w), i - 1)),
                               lambda i: i.isNotNull())
    return F.arrays_zip(at(lambda w: F.startswith(w, F.lit("\x01"))).alias("start"),
                        at(lambda w: F.endswith(w, F.lit("\x02"))).alias("end"))


def _detections(words: Column, table: Column) -> Column:
    def found(rule: Column) -> Column:
        return F.transform(_places(words, rule["regex"]), lambda place: F.struct(
            place["start"].alias("start"), (-place["end"]).alias("minus_end"), (-rule["priority"]).alias("order"),
            rule["label"].alias("label"), rule["sure"].alias("sure")))

    gated = F.filter(table, lambda rule: F.contains(words, rule["keyword"])
                     & F.contains(words, rule["name_keyword"]) & F.regexp_like(words, rule["regex"]))
    return F.array_sort(F.flatten(F.transform(gated, found)))


def _outermost(detections: Column) -> Column:
    """Sorted by start, then longest, then priority, one is suppressed if an earlier one reaches as far."""
    empty = F.struct(F.lit(-1).alias("reach"), F.filter(detections, lambda d: F.lit(False)).alias("kept"))
    return F.aggregate(detections, empty, lambda state, d: F.when(
        -d["minus_end"] > state["reach"],
        F.struct((-d["minus_end"]).alias("reach"), F.concat(state["kept"], F.array(d)).alias("kept")),
    ).otherwise(state), lambda state: state["kept"])


def _rule_table(entries: list[tuple[str, str, str, str, int, float]]) -> Column:
    """The rules as one constant; keywords get a space in front, as they begin a word."""
    fields = ("keyword", "name_keyword", "regex", "label", "priority", "sure")
    table = [dict(zip(fields, (" " + entry[0], " " + entry[1], *entry[2:]))) for entry in entries]
    return F.from_json(F.lit(json.dumps(table)), "array<struct<keyword:string,name_keyword:string,"
                                                 "regex:string,label:string,priority:int,sure:double>>")


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """License findings of each document, in one pass without a shuffle.

    Returns ``doc_id``, ``n_words``, ``base`` (start, label of every base phrase), ``detections``
    (start, end, label, sure of the rules' findings that are not suppressed; words count from 0),
    ``labels`` (distinct and sorted, of both) and ``score`` (the surest finding, 0 without any). NULL
    texts count as empty; repeated rows are returned as they are.
    """
    base = [("licen", phrase.split()[0], f"(?<= ){phrase}(?= )", label, 0, 0.5)
            for phrase, label in BASE_PHRASES.items()]
    content = F.coalesce(docs[text], F.lit(""))
    words = F.when(_speaks_of_licenses(content), F.concat(
        F.lit(" "), F.array_join(F.regexp_extract_all(lower_ascii(content), F.lit(_WORD), F.lit(0)), " "),
        F.lit(" ")))
    none = F.array().cast("array<struct<start:int,minus_end:int,order:int,label:string,sure:double>>")
    scanned = (docs.select(docs[doc_id].alias("doc_id"),
                           F.regexp_count(content, F.lit(_WORD)).cast("long").alias("n_words"),
                           words.alias("words"))
               .withColumn("base", F.coalesce(_detections(F.col("words"), _rule_table(base)), none))
               .withColumn("found", F.coalesce(F.filter(
                   _outermost(_detections(F.col("words"), _rule_table(rules()))), lambda d: d["label"] != ""), none)))
    plain = lambda d: F.struct(d["start"].alias("start"), (-d["minus_end"]).alias("end"),
                               d["label"].alias("label"), d["sure"].alias("sure"))
    every = F.concat("base", "found")
    return scanned.select(
        "doc_id", "n_words",
        F.transform("base", lambda d: F.struct(d["start"].alias("start"), d["label"].alias("label"))).alias("base"),
        F.transform("found", plain).alias("detections"),
        F.array_sort(F.array_distinct(every["label"])).alias("labels"),
        F.coalesce(F.array_max(every["sure"]), F.lit(0.0)).alias("score"))
