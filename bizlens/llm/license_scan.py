"""Finding licence statements in texts with ordered signature rules.

A text that holds none of a few telltale words is passed over at once. In the
others each signature is tried only where its anchor word stands. Signatures have
priorities: an identifier line outweighs a grant, which outweighs a link and a
bare name. A finding that lies inside another one of the same or a higher
priority is dropped, so "GNU Lesser General Public License" is not also reported
for the shorter names within it. Plain phrases are counted beside the signatures
and always keep their labels.

Words are runs of ASCII letters and digits and all other characters beyond ASCII;
A-Z count as a-z. Null and empty texts hold no words and no findings. All work is
done per row by built-in functions.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.exprs import ascii_lower, let, read_table, whole

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label | pattern of the name as words | pattern of the identifier as words. The first word is the anchor.
LICENSES = """
afl-3.0|academic free licen[cs]e(?: v(?:ersion)? ?3(?: 0)?)?|afl 3 0
agpl-3.0|affero general public licen[cs]e(?: v(?:ersion)? ?3(?: 0)?)?|agpl 3 0
agpl-3.0|gnu affero (?:general public )?licen[cs]e|agplv3
apache-1.1|apache (?:software )?licen[cs]e v(?:ersion)? ?1 1|apache 1 1
apache-2.0|apache (?:software )?licen[cs]e (?:v(?:ersion)? ?)?2(?: 0)?|apache 2 0
apsl-2.0|apple public source licen[cs]e|apsl 2 0
artistic-1.0|artistic licen[cs]e (?:v(?:ersion)? ?)?1(?: 0)?|artistic 1 0
artistic-2.0|artistic licen[cs]e (?:v(?:ersion)? ?)?2(?: 0)?|artistic 2 0
beerware|beer ?ware licen[cs]e|beerware
blueoak-1.0.0|blue oak model licen[cs]e|blueoak 1 0 0
bsd-2-clause|simplified bsd licen[cs]e|bsd 2 clause
bsd-2-clause|freebsd licen[cs]e|bsd 2 clause freebsd
bsd-2-clause|bsd (?:2|two) clause licen[cs]e|bsd 2 clause simplified
bsd-3-clause|bsd (?:3|three) clause licen[cs]e|bsd 3 clause
bsd-3-clause|(?:new|modified|revised) bsd licen[cs]e|bsd 3 clause new
bsd-4-clause|(?:original|old) bsd licen[cs]e|bsd 4 clause
bsl-1.0|boost software licen[cs]e|bsl 1 0
busl-1.1|business source licen[cs]e|busl 1 1
cc-by-4.0|creative commons attribution(?: 4 0)?(?: international)?(?: public)? licen[cs]e|cc by 4 0
cc-by-3.0|creative commons attribution 3 0(?: unported)?(?: licen[cs]e)?|cc by 3 0
cc-by-nc-4.0|creative commons attribution non ?commercial(?: 4 0)?(?: international)?(?: licen[cs]e)?|cc by nc 4 0
cc-by-nc-nd-4.0|creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: 4 0)?|cc by nc nd 4 0
cc-by-nc-sa-4.0|creative commons attribution non ?commercial share ?alike(?: 4 0)?|cc by nc sa 4 0
cc-by-nd-4.0|creative commons attribution no ?deriv(?:ative)?s(?: 4 0)?|cc by nd 4 0
cc-by-sa-4.0|creative commons attribution share ?alike(?: 4 0)?(?: international)?(?: licen[cs]e)?|cc by sa 4 0
cc-by-sa-3.0|creative commons attribution share ?alike 3 0(?: unported)?|cc by sa 3 0
cc0-1.0|creative commons (?:zero|cc0)(?: 1 0)?(?: universal)?|cc0 1 0
cddl-1.0|common development and distribution licen[cs]e|cddl 1 0
cecill-2.1|cecill(?: free software)? licen[cs]e|cecill 2 1
cpl-1.0|common public licen[cs]e|cpl 1 0
ecl-2.0|educational community licen[cs]e|ecl 2 0
elastic-2.0|elastic licen[cs]e(?: 2 0)?|elastic 2 0
epl-1.0|eclipse public licen[cs]e v(?:ersion)? ?1(?: 0)?|epl 1 0
epl-2.0|eclipse public licen[cs]e(?: v(?:ersion)? ?2(?: 0)?)?|epl 2 0
eupl-1.2|european union public licen[cs]e|eupl 1 2
gfdl-1.3|gnu free documentation licen[cs]e|gfdl 1 3
gpl-2.0|gnu general public licen[cs]e v(?:ersion)? ?2(?: 0)?|gpl 2 0
gpl-2.0|gnu gpl v(?:ersion)? ?2(?: 0)?|gplv2
gpl-3.0|gnu general public licen[cs]e v(?:ersion)? ?3(?: 0)?|gpl 3 0
gpl-3.0|gnu gpl v(?:ersion)? ?3(?: 0)?|gplv3
gpl|gnu (?:general public licen[cs]e|gpl)|gpl
hpnd|historical permission notice and disclaimer licen[cs]e|hpnd
ijg|independent jpeg group licen[cs]e|ijg
intel|intel open source licen[cs]e|intel
ipl-1.0|ibm public licen[cs]e|ipl 1 0
isc|isc licen[cs]e|isc
lgpl-2.1|gnu lesser general public licen[cs]e v(?:ersion)? ?2 1|lgpl 2 1
lgpl-3.0|gnu lesser general public licen[cs]e v(?:ersion)? ?3(?: 0)?|lgpl 3 0
lgpl|gnu (?:lesser|library) general public licen[cs]e|lgpl
lgpl|lesser general public licen[cs]e|lgplv3
lppl-1.3c|latex project public licen[cs]e|lppl 1 3c
mit|mit(?: x11| expat)? licen[cs]e|mit
mit|expat licen[cs]e|mit expat
mit-0|mit no attribution licen[cs]e|mit 0
mpl-1.1|mozilla public licen[cs]e v(?:ersion)? ?1 1|mpl 1 1
mpl-2.0|mozilla public licen[cs]e(?: v(?:ersion)? ?2(?: 0)?)?|mpl 2 0
ms-pl|microsoft public licen[cs]e|ms pl
ms-rl|microsoft reciprocal licen[cs]e|ms rl
mulan-2.0|mulan permissive software licen[cs]e|mulanpsl 2 0
ncsa|ncsa open source licen[cs]e|ncsa
npl-1.1|netscape public licen[cs]e|npl 1 1
odbl-1.0|open (?:data commons open )?database licen[cs]e|odbl 1 0
ofl-1.1|sil open font licen[cs]e|ofl 1 1
openssl|openssl licen[cs]e|openssl
osl-3.0|open software licen[cs]e|osl 3 0
php-3.01|php licen[cs]e|php 3 01
postgresql|postgresql licen[cs]e|postgresql
python-2.0|python (?:software foundation )?licen[cs]e|python 2 0
qpl-1.0|q public licen[cs]e|qpl 1 0
ruby|ruby licen[cs]e|ruby
sspl-1.0|server side public licen[cs]e|sspl 1 0
unicode|unicode licen[cs]e agreement|unicode dfs 2016
unlicense|unlicen[cs]e|unlicense
upl-1.0|universal permissive licen[cs]e|upl 1 0
vim|vim licen[cs]e|vim
w3c|w3c software (?:notice and )?licen[cs]e|w3c
wtfpl|do what the f\\w+ you want to public licen[cs]e|wtfpl
zlib|zlib(?: libpng)? licen[cs]e|zlib
zpl-2.1|zope public licen[cs]e|zpl 2 1
"""
#: Label | words that only occur in the text of that licence.
TEXTS = """
apache-2.0|unless required by applicable law or agreed to in writing software distributed under the license
bsd|redistribution and use in source and binary forms with or without modification are permitted
gpl|this program is free software you can redistribute it and or modify it under the terms of
isc|permission to use copy modify and or distribute this software for any purpose with or without fee
mit|permission is hereby granted free of charge to any person obtaining a copy of this software
public-domain|this is free and unencumbered software released into the public domain
zlib|altered source versions must be plainly marked as such
"""
#: One of these stands in every text that a signature fits.
TELLTALES = r"licen[cs]|redistribut|permission|gpl|unencumbered|altered\W+source|creative commons|creative\W+commons"

FORMS = (  # anchor (empty: the first word of the name), pattern, priority, certainty; n: name, i: identifier
    ("spdx", "spdx licen[cs]e identifier {i}", 4, 1.0),
    ("under", "under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?{n}", 3, 0.95),
    ("opensource", "opensource org licen[cs]es? {i}", 2, 0.9),
    ("", "{n}", 1, 0.8),
)


def signature_rules() -> list[dict]:
    """All signatures as anchor, pattern, label, priority (1 to 4) and certainty."""
    rules = []
    for line in LICENSES.strip().splitlines():
        label, name, ident = line.split("|", 2)[0], *_split_name(line)
        for anchor, form, priority, certainty in FORMS:
            for first in [anchor] if anchor else _first_words(name):
                pattern = "^" + form.format(n=f"(?:{name})", i=ident) + "(?= |$)"
                rules.append({"anchor": first, "pattern": pattern, "label": label, "priority": priority, "certainty": certainty})
    for line in TEXTS.strip().splitlines():
        label, words = line.split("|")
        rules.append({"anchor": words.split()[0], "pattern": f"^{words}(?= |$)", "label": label, "priority": 4, "certainty": 1.0})
    return rules


def longest_signature(rules: list[dict]) -> int:
    """No signature fits more words than this: every space in a pattern parts two words at most."""
    return max(r["pattern"].removesuffix("(?= |$)").count(" ") for r in rules) + 1


def _split_name(line: str) -> tuple[str, str]:
    rest, ident = line.rsplit("|", 1)
    return rest.split("|", 1)[1], ident


def _first_words(name: str) -> list[str]:
    """The words a name pattern can begin with."""
    if name.startswith("(?:"):
        return name[3 : name.index(")")].split("|")
    first = name.split(" ")[0].split("(")[0]
    if "licen[cs]e" in first:
        return [first.replace("[cs]", c) for c in "cs"]
    return [first, first + "ware"] if first == "beer" else [first]


def scan_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Add ``n_words``, phrase places, labels, ``score`` and the surviving ``findings`` of every text.

    ``findings`` is an array of (first_word, last_word, priority, label,
    certainty); ``score`` the largest certainty, 0.6 where only a phrase was found.
    """
    rules = signature_rules()
    context_words = longest_signature(rules)
    kind = "array<struct<anchor:string,pattern:string,label:string,priority:int,certainty:double>>"
    table = F.from_json(F.lit(json.dumps(rules)), kind)
    anchors = F.split(F.lit("|".join(sorted({r["anchor"] for r in rules}))), r"\|")
    finding = "struct<first_word:int,last_word:int,priority:int,label:string,certainty:double>"

    def places(words: Column, phrase: str) -> Column:
        first, *rest = phrase.split()

        def fits(w: Column, i: Column) -> Column:
            return reduce(lambda a, b: a & b, [F.coalesce(F.get(words, i + k) == x, F.lit(False)) for k, x in enumerate(rest, 1)], w == first)

        hits = F.filter(F.transform(words, lambda w, i: F.when(fits(w, i), i)), lambda i: i.isNotNull())
        return F.transform(hits, lambda i: F.struct(i.alias("at"), F.lit(phrases[phrase]).alias("label")))

    def signatures(words: Column) -> Column:
        spots = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda s: F.array_contains(anchors, s["w"]))

        def at_spot(s: Column) -> Column:
            context = F.array_join(F.slice(words, s["i"] + 1, F.lit(context_words)), " ")

            def hits(c: Column) -> Column:
                fit = F.filter(table, lambda r: (r["anchor"] == s["w"]) & F.regexp_like(c, r["pattern"]))
                return F.transform(
                    fit,
                    lambda r: F.struct(
                        s["i"].alias("first_word"),
                        (s["i"] + F.size(F.split(F.regexp_substr(c, r["pattern"]), " ")) - 1).alias("last_word"),
                        r["priority"].alias("priority"), r["label"].alias("label"), r["certainty"].alias("certainty"),
                    ),
                )

            return let(context, hits)

        return F.flatten(F.transform(spots, at_spot))

    def survivors(found: Column) -> Column:
        """Sweep by start, longest first, with the furthest end seen per priority."""
        order = F.sort_array(
            F.transform(found, lambda d: F.struct(d["first_word"].alias("s"), (-d["last_word"]).alias("e"), (-d["priority"]).alias("p"), d.alias("d")))
        )
        zero = F.struct(F.array_repeat(F.lit(-1), 4).alias("ends"), F.array().cast(f"array<{finding}>").alias("kept"))

        def step(acc: Column, x: Column) -> Column:
            d = x["d"]
            inside = F.array_max(F.slice(acc["ends"], d["priority"], F.lit(4))) >= d["last_word"]
            ends = F.transform(acc["ends"], lambda e, i: F.when(i + 1 == d["priority"], F.greatest(e, d["last_word"])).otherwise(e))
            return F.struct(ends.alias("ends"), F.when(inside, acc["kept"]).otherwise(F.concat(acc["kept"], F.array(d))).alias("kept"))

        return F.aggregate(order, zero, step, lambda a: a["kept"])

    body = whole(text)
    lasts = "|".join(sorted({p.split()[-1] for p in phrases}))
    worth = body.rlike(f"(?i){TELLTALES}|{lasts}")
    words = F.filter(F.split(ascii_lower(body), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    scanned = let(
        words,
        lambda w: F.struct(
            F.array_sort(F.flatten(F.array(*[places(w, p) for p in phrases]))).alias("base"),
            survivors(signatures(w)).alias("findings"),
        ),
    )
    out = docs.withColumns({"n_words": F.regexp_count(body, F.lit(ANY_CASE_WORD)).cast("long"), "_scan": F.when(worth, scanned)})
    none = F.array().cast(f"array<{finding}>")
    out = out.withColumns(
        {"_base": F.coalesce(F.col("_scan.base"), F.array().cast("array<struct<at:int,label:string>>")), "findings": F.coalesce(F.col("_scan.findings"), none)}
    )
    base_labels, found_labels = F.array_distinct(F.col("_base.label")), F.col("findings.label")
    return out.withColumns(
        {
            "n_base": F.size("_base").cast("long"),
            "first_word": F.array_min("_base.at").cast("long"),
            "last_word": F.array_max("_base.at").cast("long"),
            "base_labels": F.array_join(F.array_sort(base_labels), ","),
            "labels": F.array_join(F.array_sort(F.array_union(base_labels, found_labels)), ","),
            "score": F.coalesce(F.array_max("findings.certainty"), F.when(F.size("_base") > 0, 0.6).otherwise(0.0)),
        }
    ).drop("_scan", "_base")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases, labels and certainty of every document."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scanned.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", F.size("findings").alias("n_findings"))
