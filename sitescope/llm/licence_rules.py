"""Licence statements in documents, recognised sentence by sentence.

Sentences are normalised first: comment signs, names of holders and references to further files go.
A statement that something is licensed under named licences gives an identifier for each of them,
other known sentences have one of their own.  The sequence of identifiers is then matched against
ordered rules.  Whole licences come before their parts, and what a rule has matched is gone for the
rules after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _gnu_names() -> dict[str, tuple[str, str]]:
    """Names of the GNU licences: with "or any later version" first, then each version alone."""
    families = {
        "gpl": ("general public license|gpl", ("3", "2")),
        "lgpl": ("(?:lesser|library) general public license|lgpl", ("3", "2 1", "2")),
        "agpl": ("affero general public license|agpl", ("3",)),
    }
    publisher = "(?: as published by the free software foundation)?"
    names = {}
    for suffix, licence, more in (
        ("_or_later", "or-later", "(?: or| and)(?: at your option)?(?: any)? (?:later|newer|above)"),
        ("", "only", ""),
    ):
        for family, (words, versions) in families.items():
            for version in versions:
                number = version if " " in version else f"{version}(?: 0)?(?! 1\\b)"
                pattern = f"(?:gnu )?(?:{words})(?: (?:gnu )?[al]?gpl)?{publisher}(?: either)?(?: version| ver)? ?(?:v ?)?{number}\\b(?: of the license)?{publisher}{more}"
                full = version.replace(" ", ".") if " " in version else f"{version}.0"
                names[family + version.replace(" ", "_") + suffix] = (f"{family.upper()}-{full}-{licence}", pattern)
    return names


def _creative_commons_names() -> dict[str, tuple[str, str]]:
    """Names of the Creative Commons licences, version 4.0."""
    words = {"by": "(?:by|attribution)", "nc": "(?:nc|non ?commercial)", "nd": "(?:nd|no ?deriv(?:ative)?s)", "sa": "(?:sa|share ?alike)"}
    names = {}
    for terms in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"):
        pattern = " ".join(words[term] for term in terms.split())
        names[f"cc_{terms.replace(' ', '_')}4"] = (
            f"CC-{terms.upper().replace(' ', '-')}-4.0",
            f"(?:creative commons )?(?:cc )?{pattern}(?: international)?(?: public)?(?: license)?(?: version)? ?(?:v ?)?4(?: 0)?\\b",
        )
    return names


#: What statements call a licence: identifier, licence, pattern of the normalised name.
NAMES = {
    "apache2": ("Apache-2.0", r"(?:apache(?: software)?(?: license)?|asl)(?: version)? ?(?:v ?)?2(?: 0)?\b"),
    "mit": ("MIT", r"(?:mit|expat)\b(?! 0\b| no attribution| style| like)"),
    **_gnu_names(),
    "bsd3": ("BSD-3-Clause", r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)\b"),
    "bsd2": ("BSD-2-Clause", r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)\b"),
    "isc": ("ISC", r"isc\b"),
    "mpl2": ("MPL-2.0", r"(?:mozilla public license|mpl)(?: mpl)?(?: version)? ?(?:v ?)?2(?: 0)?\b"),
    **_creative_commons_names(),
    "unlicense": ("Unlicense", r"unlicense\b"),
}

#: Known sentences, as normalised: lower case, words of letters and digits with single spaces.
SENTENCES = {f"licensed under {name}": name for name in NAMES} | {
    "mit license": "mit",
    "the mit license": "mit",
    "the mit license mit": "mit",
    "you may not use this file except in compliance with the license": "apache_comply",
    "you may obtain a copy of the license at": "apache_copy",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit_grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit_notice",
    "see the gnu general public license for more details": "gpl_details",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd_grant",
    "redistributions of source code must retain the above copyright notice": "bsd_source",
    "redistributions in binary form must reproduce the above copyright notice": "bsd_binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd_advert",
    "no name may be used to endorse or promote products without permission": "bsd_names",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc_grant",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}

#: Sequences of sentences that make up a licence's text or notice, longer ones first.
TEXTS = {
    "Apache-2.0": ["apache2 apache_comply apache_copy", "apache2 apache_comply"],
    "MIT": ["mit mit_grant mit_notice", "mit_grant mit_notice", "mit mit_notice", "mit_notice"],
    "BSD-3-Clause": ["bsd_grant bsd_source bsd_binary bsd_names"],
    "BSD-2-Clause": ["bsd_grant bsd_source bsd_binary"],
    "ISC": ["isc_grant"],
}

#: Licences by sequence of sentences, the first match winning.
RULES = [("BSD-4-Clause", "bsd_grant bsd_source bsd_binary bsd_advert")] + [
    (licence, sequence) for name, (licence, _) in NAMES.items() for sequence in [*TEXTS.get(licence, []), name]
]

#: Every known sentence holds one of these, so texts without them need no closer look.
SIGNS = (
    "licen", "redistribut", "permission", "public domain", "all rights reserved", "advertising materials", "endorse",
    "gpl", "apache", "bsd", "cc by", "cc-by", "creative commons", "under mit", "under the mit",
)

#: Lines that are sentences of their own, with or without a stop: who holds the copyright, and tags.
OWN_LINE = r"(?m)^((?:(?i:copyright)[ \t]+(?:\([cC]\)|©|[0-9]|[A-Z][a-z])|\([cC]\)[ \t]*[0-9]|©|SPDX-).*)$"

#: Comment signs, bullets and indents at the start of a line.
LINE_SIGNS = r"(?m)^(?:[^A-Za-z0-9\n©(]++|(?:dnl|REM|rem)\b)++"

#: A line that opens a statement does not continue the line before it.
OPENING_LINE = r"(?m)^(?=(?:Licensed|Released|Distributed|Published) under\s|Licen[sc]e:)"

#: A sentence ends at a stop before white space, other marks between them aside, or at an empty line.
#: The stop of "v. 2.0" ends none, nor do the semicolon before "either version 2 of the License" and
#: the colon of a label such as "License:".
SENTENCE_END = r"(?:[!?]|(?<!\b[Vv])\.|;(?!\s+(?:either|version)\s)|(?<!Identifier|[Ll]icense|[Ll]icence):)[^A-Za-z0-9\s]*\s+|\n\s*\n"

#: Wordings of normalised sentences, and what stands for them.
WORDINGS = [
    ("licence", "license"),
    ("^(?:[0-9]|[a-d]|i+) (?=redistribution|neither|all advertising)", ""),
    ("^(redistributions (?:of source code must retain|in binary form must reproduce) the above copyright notice) .*", "$1"),
    ("^.*\\bnames? of .* may (?:not )?be used to endorse or promote products .*", "no name may be used to endorse or promote products without permission"),
    ("^permission to use copy modify and distribute ", "permission to use copy modify and or distribute "),
    ("^(you may obtain a copy of the license at) https? www apache org .*", "$1"),
    ("^(permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files) .*", "$1"),
    ("\\b(version [0-9](?: [0-9])?) of the (gnu (?:[a-z]+ )?general public license)", "$2 $1"),
]

_GIVEN = "licensed|released|distributed|redistributed|published|provided|available|offered|shared|covered"
_BETWEEN = f"(?:(?:and|or|dual|double|free|open|source|software|also|hereby|freely|now|made|an?|project|library|{_GIVEN}) ){{0,8}}"
_TERMS = "(?: either| both)?(?: of)?(?: the)?(?: terms(?: and conditions)? of)?(?: either| both)?(?: of)?(?: the| an?)? "

#: A statement up to the first licence's name.  Denied, supposed and past ones do not count.
STATEMENT = (
    "^(?!.{0,300}\\b(?:not|never|no longer|formerly|previously|if|unless|whether)\\b.{0,100} (?:under|to) )(?!.*\\bcommons clause\\b)"
    f"(?:(?:(?:copyright .{{0,300}} |.{{0,300}}?\\b(?:is|are) )?{_BETWEEN}(?:{_GIVEN}) under"
    "|.{0,300}?\\b(?:is|are) (?:under|subject to)"
    f"|.{{0,300}}?\\bmodify (?:it |them )?under){_TERMS}"
    "|(?:spdx license identifier|license) )(.+)$"
)

#: What stands between the names of several licences.
NEXT_NAME = (
    "(?: (?:and|or)(?:(?: (?!not\\b)[a-z0-9]+){0,6}? under)?(?: the| an?)?(?: terms of(?: the)?)?|(?<=\\bmit)|(?<=\\b2 0)) "
    "(?=(?:mit|expat|apache|asl|gnu|[al]?gpl(?:v?[0-9])?|bsd|isc|mozilla|mpl|cc|creative|unlicense|[23] clause|simplified bsd|(?:new|modified|revised) bsd)\\b)"
)


def normalised_sentence(sentence: Column) -> Column:
    """Lower-case words, with one wording for what notices say in several."""
    words = F.trim(F.regexp_replace(F.regexp_replace(F.lower(sentence), r"(?<=[0-9])\+", " or later"), "[^a-z0-9]+", " "))
    for wording, stand_in in WORDINGS:
        words = F.regexp_replace(words, wording, stand_in)
    return words


def _named(name: Column) -> Column:
    """The known sentence for a licence's name; null for other words."""
    found = F.lit(None).cast("string")
    for identifier, (_, pattern) in reversed(NAMES.items()):
        found = F.when(name.rlike(f"^{pattern}"), f"licensed under {identifier}").otherwise(found)
    return found


def _known_sentences(sentence: Column) -> Column:
    """A normalised sentence, or one for each licence that it names."""
    names = F.split(F.regexp_extract(sentence, STATEMENT, 1), NEXT_NAME)
    return F.when(sentence.rlike(STATEMENT), F.array_distinct(F.transform(names, _named))).otherwise(F.array(sentence))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    lines = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, LINE_SIGNS, ""), OWN_LINE, "\n\n$1\n\n"), OPENING_LINE, "\n\n")
    sentences = F.filter(F.transform(F.split(lines, SENTENCE_END), normalised_sentence), _any_sign)
    found = F.transform(F.flatten(F.transform(sentences, _known_sentences)), lambda s: F.when(s.isNotNull(), F.try_element_at(known, s)))
    return F.when(_any_sign(F.lower(text)), F.filter(found, lambda i: i.isNotNull())).otherwise(F.array().cast("array<string>"))


def _any_sign(text: Column) -> Column:
    has = F.contains(text, F.lit(SIGNS[0]))
    for sign in SIGNS[1:]:
        has = has | F.contains(text, F.lit(sign))
    return has


def matched_licences(ids: Column) -> Column:
    """Licences whose rule matches the sequence ``ids``, each once, in order of the rules."""
    framed = lambda names: "".join(f"<{name}>" for name in names.split())
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(framed(sequence)).alias("sequence")) for name, sequence in RULES])
    sequence = F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    start = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("found"))

    def apply(done: Column, rule: Column) -> Column:
        hit = F.contains(done["rest"], rule["sequence"])
        return F.struct(
            F.when(hit, F.replace(done["rest"], rule["sequence"], F.lit("|"))).otherwise(done["rest"]).alias("rest"),
            F.when(hit, F.array_append(done["found"], rule["name"])).otherwise(done["found"]).alias("found"),
        )

    return F.when(F.size(ids) == 0, F.array().cast("array<string>")).otherwise(
        F.aggregate(rules, start, apply, lambda done: F.array_distinct(done["found"]))
    )


def document_licences(documents: DataFrame) -> DataFrame:
    """Licences that each document states: doc_id, licences, sentences (identifiers, in order).

    Both arrays are empty where there is no known sentence, and for a missing or empty text.
    Repeated rows give repeated results, other columns are ignored, and an empty table gives no rows.
    """
    found = documents.select("doc_id", sentence_ids(F.coalesce("text", F.lit(""))).alias("sentences"))
    return found.select("doc_id", matched_licences(F.col("sentences")).alias("licences"), "sentences")
