"""Finding licence statements in texts with ordered signature rules.

Texts are reduced to lower-case words, so punctuation, line breaks and case
never hide a statement.  Each rule is a regular expression over these words
with a keyword; a rule runs only on texts that hold its keyword.  Where
detections overlap, rules with a better priority win: a detection that lies
within one already accepted is suppressed, so "apache license version 2 0"
is not also reported as "apache license".

Alongside the rules, fixed phrases are reported wherever their words stand
consecutively; they are never suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import lower_words, slices
from repopulse.session import ship_package

# Phrase -> label, reported at every place where the words stand together.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# label | how texts name the licence | keywords, one of which must occur | SPDX identifiers, as words
LICENSES = """
apache-2.0 | apache (software )?licen[cs]e (version |v)?2( 0)? | apache | apache (version |v)?2( 0)?
apache-1.1 | apache (software )?licen[cs]e (version )?1 1 | apache | apache 1 1
apache | apache (software )?licen[cs]e | apache | apache
mit-0 | mit no attribution( licen[cs]e)? | attribution | mit 0
mit | (mit|expat)( x11)? licen[cs]e | licen | mit
bsd-2-clause | ((2 clause|two clause|simplified|freebsd) bsd|bsd (2|two) clause( simplified)?)( licen[cs]e)? | bsd | bsd 2 clause
bsd-3-clause | ((3 clause|three clause|new|revised|modified) bsd|bsd (3|three) clause( new or revised| new| revised)?)( licen[cs]e)? | bsd | bsd 3 clause
bsd-4-clause | ((4 clause|four clause|original) bsd|bsd (4|four) clause( original or old| original)?)( licen[cs]e)? | bsd | bsd 4 clause
0bsd | (zero clause bsd|bsd zero clause)( licen[cs]e)? | bsd | 0bsd
bsd | bsd( style)? licen[cs]e | bsd | bsd
gpl-2.0 | (gnu )?(general public licen[cs]e|gpl) ?(version |v)?2( 0)? | gpl, general public | gpl 2 0( only| or later)?
gpl-3.0 | (gnu )?(general public licen[cs]e|gpl) ?(version |v)?3( 0)? | gpl, general public | gpl 3 0( only| or later)?
gpl | gnu (general public licen[cs]e|gpl) | gnu | gpl
lgpl-2.1 | (gnu )?(lesser general public licen[cs]e|lgpl) ?(version |v)?2 1 | lgpl, lesser | lgpl 2 1( only| or later)?
lgpl-3.0 | (gnu )?(lesser general public licen[cs]e|lgpl) ?(version |v)?3( 0)? | lgpl, lesser | lgpl 3 0( only| or later)?
lgpl | (gnu )?(lesser|library) general public licen[cs]e | general public | lgpl
agpl-3.0 | (gnu )?(affero general public licen[cs]e|agpl) ?(version |v)?3( 0)? | agpl, affero | agpl 3 0( only| or later)?
agpl | (gnu )?affero general public licen[cs]e | affero | agpl
gfdl | gnu free documentation licen[cs]e | documentation | gfdl( 1 [123])?
mpl-1.1 | mozilla public licen[cs]e (version |v)?1 1 | mozilla | mpl 1 1
mpl-2.0 | mozilla public licen[cs]e (version |v)?2( 0)? | mozilla | mpl 2 0
mpl | mozilla public licen[cs]e | mozilla | mpl
epl-1.0 | eclipse public licen[cs]e (version |v)?1( 0)? | eclipse | epl 1 0
epl-2.0 | eclipse public licen[cs]e (version |v)?2( 0)? | eclipse | epl 2 0
cddl | common development and distribution licen[cs]e | distribution | cddl 1 [01]
cpl-1.0 | common public licen[cs]e | common | cpl 1 0
eupl | european union public licen[cs]e | european | eupl 1 [12]
artistic | (perl )?artistic licen[cs]e( 2 0)? | artistic | artistic [12] 0
boost | boost software licen[cs]e( (version )?1 0)? | boost | bsl 1 0
busl | business source licen[cs]e | business | busl 1 1
isc | isc licen[cs]e | isc | isc
zlib | zlib( libpng)? licen[cs]e | zlib | zlib
unlicense | (the )?unlicense | unlicense | unlicense
wtfpl | do what the fuck you want to public licen[cs]e | want | wtfpl
postgresql | postgresql licen[cs]e | postgresql | postgresql
python | (python software foundation|psf) licen[cs]e | licen | (python 2 0|psf 2 0)
php | php licen[cs]e | php | php 3 01?
ruby | ruby licen[cs]e | ruby | ruby
openssl | openssl licen[cs]e | openssl | openssl
ofl | (sil )?open font licen[cs]e | font | ofl 1 [01]
odbl | open (data commons open )?database licen[cs]e | database | odbl 1 0
odc-by | open data commons attribution licen[cs]e | commons | odc by 1 0
pddl | public domain dedication and licen[cs]e | dedication | pddl 1 0
ogl | open government licen[cs]e | government | ogl uk [123] 0
ms-pl | microsoft public licen[cs]e | microsoft | ms pl
ms-rl | microsoft reciprocal licen[cs]e | microsoft | ms rl
sspl | server side public licen[cs]e | server | sspl 1 0
elastic | elastic licen[cs]e( 2 0)? | elastic | elastic 2 0
llama | llama [234]?( [123])? ?community licen[cs]e | llama | llama [23]
openrail | (creative ml |bigscience )?open ?rail( m)?( licen[cs]e)? | rail | openrail
cc0 | (creative commons zero|cc0|cc zero)( 1 0)?( universal)? | cc0, zero | cc0 1 0
cc-by-nc-nd | (creative commons attribution noncommercial noderiv(ative)?s|cc by nc nd) ?[1-4]?( [05])? | nc nd, noderiv | cc by nc nd [1-4] [05]
cc-by-nc-sa | (creative commons attribution noncommercial sharealike|cc by nc sa) ?[1-4]?( [05])? | nc sa, sharealike | cc by nc sa [1-4] [05]
cc-by-nc | (creative commons attribution noncommercial|cc by nc) ?[1-4]?( [05])? | by nc, noncommercial | cc by nc [1-4] [05]
cc-by-nd | (creative commons attribution noderiv(ative)?s|cc by nd) ?[1-4]?( [05])? | by nd, noderiv | cc by nd [1-4] [05]
cc-by-sa | (creative commons attribution sharealike|cc by sa) ?[1-4]?( [05])? | by sa, sharealike | cc by sa [1-4] [05]
cc-by | (creative commons attribution|cc by) ?[1-4]?( [05])? | cc by, creative commons | cc by [1-4] [05]
proprietary | (proprietary|commercial) licen[cs]e | licen | licenseref proprietary
"""

# Licences given by their text or usual notice, not by name.
# label | words of the text | words that must occur
TEXTS = """
ofl | permission is hereby granted free of charge to any person obtaining a copy of the font software | permission is hereby
boost | permission is hereby granted free of charge to any person or organization obtaining a copy | permission is hereby
mit-0 | permission is hereby granted free of charge( [^ ]+){30,80}? furnished to do so the software is provided | permission is hereby
mit | permission is hereby granted free of charge( to any person obtaining a copy( of this software)?)? | permission is hereby
0bsd | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted the software is provided | permission to use
isc | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted | permission to use
postgresql | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement | permission to use
bsd-4-clause | redistribution and use in source and binary forms( [^ ]+){20,150}? advertising materials( [^ ]+){10,100}? endorse or promote | redistribution and use
bsd-3-clause | redistribution and use in source and binary forms( [^ ]+){20,150}? endorse or promote | redistribution and use
bsd-2-clause | redistribution and use in source and binary forms( [^ ]+){20,100}? provided with the distribution this software is provided | redistribution and use
bsd | redistribution and use in source and binary forms | redistribution and use
zlib | this software is provided as is without any express or implied warranty in no event will the authors be held liable | without any express
unlicense | this is free and unencumbered software released into the public domain | unencumbered
wtfpl | everyone is permitted to copy and distribute verbatim or modified copies of this license document | everyone is permitted
cc0 | dedicated the work to the public domain | dedicated the work
agpl-3.0 | modify it under the terms of the gnu affero general public license as published by the free software foundation (either )?version 3 | affero
lgpl-2.1 | modify it under the terms of the gnu lesser general public license as published by the free software foundation (either )?version 2 1 | lesser
lgpl-3.0 | modify it under the terms of the gnu lesser general public license as published by the free software foundation (either )?version 3 | lesser
gpl-2.0 | modify it under the terms of the gnu general public license (version 2 as published by|as published by the free software foundation (either )?version 2) | modify it under
gpl-3.0 | modify it under the terms of the gnu general public license as published by the free software foundation (either )?version 3 | modify it under
mpl-2.0 | subject to the terms of the mozilla public license v(ersion)? ?2 0 | mozilla
epl-1.0 | made available under the terms of the eclipse public license (v|version )?1 0 | eclipse
epl-2.0 | made available under the terms of the eclipse public license (v|version )?2 0 | eclipse
"""
TEXT_SCORE = 0.95

# How strong the evidence is, strongest first; {name} and {spdx} come from
# the table above.  The order is the priority of the rules.
STATEMENTS = (
    (r"spdx licen[cs]e identifier {spdx}", 1.0),
    (r"(licensed|released|distributed|published|available|redistributed) under (the )?(terms of )?(the |an? )?{name}", 0.9),
    # Short names are ordinary words, so they need a clear verb.
    (r"(licensed|released) under (the )?(terms of )?(the )?{spdx}", 0.9),
    (r"(subject to|governed by|covered by|see) (the )?(terms of )?(the )?{name}", 0.7),
    (r"{name}", 0.5),
)
PHRASE_SCORE = 0.4


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    score: float


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, best priority first: texts, then by kind of statement, then by table row."""
    licenses = [line.split(" | ") for line in LICENSES.strip().splitlines()]
    found = [
        Rule(label, (gate.encode(),), re.compile(f"(?<= )({body})(?= )".encode()), TEXT_SCORE)
        for label, body, gate in (line.split(" | ") for line in TEXTS.strip().splitlines())
    ]
    for template, score in STATEMENTS:
        for label, name, keywords, spdx in licenses:
            body = template.replace("{name}", f"({name})").replace("{spdx}", f"({spdx})")
            gates = keywords if "{name}" in template else "spdx" if "spdx " in template else "licensed under, released under"
            pattern = re.compile(f"(?<= )({body})(?= )".encode())
            found.append(Rule(label, tuple(k.encode() for k in gates.split(", ")), pattern, score))
    return tuple(found)


def words_before(line: bytes, places: list[int]) -> list[int]:
    """How many spaces stand before each of the ascending places."""
    counts, at, count = [], 0, 0
    for place in places:
        count += line.count(b" ", at, place)
        at = place
        counts.append(count)
    return counts


def phrase_places(line: bytes) -> list[tuple[int, int, str]]:
    """(first word, words, label) of each fixed phrase; places may overlap."""
    places = []
    for phrase, label in PHRASES.items():
        found = [m.start() for m in re.finditer(f"(?= {phrase} )".encode(), line)]
        places += [(word, phrase.count(" ") + 1, label) for word in words_before(line, found)]
    return sorted(places)


def detections(line: bytes) -> list[tuple[int, int, str, float]]:
    """(start, end, label, score) of the rule matches that no match of a rule
    with better priority contains."""
    kept: list[tuple[int, int, str, float]] = []
    # Intervals accepted so far that lie in no other: both ends ascend.
    starts: list[int] = []
    ends: list[int] = []
    present: dict[bytes, bool] = {}
    for rule in rules():
        for keyword in rule.keywords:
            if keyword not in present:
                present[keyword] = keyword in line
        if any(present[keyword] for keyword in rule.keywords):
            accepted = []
            for match in rule.pattern.finditer(line):
                start, end = match.span()
                at = bisect_right(starts, start)
                if not at or ends[at - 1] < end:
                    accepted.append((start, end))
            if accepted:
                kept += [(start, end, rule.label, rule.score) for start, end in accepted]
                starts, ends = outermost(starts, ends, accepted)
    return kept


def outermost(starts: list[int], ends: list[int], more: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """The intervals of both lists that lie in no other, as starts and ends."""
    merged: list[tuple[int, int]] = []
    # Of equal starts the longest comes first.
    for start, end in sorted([*zip(starts, ends), *more], key=lambda i: (i[0], -i[1])):
        if not merged or end > merged[-1][1]:
            merged.append((start, end))
    return [start for start, _ in merged], [end for _, end in merged]


# Every rule and phrase holds one of these, so texts without them are done.
SIGNS = (b"licen", b" cc", b"gpl", b"creative commons", b"rail", b"bsd", b"attribution", b"reserved", b"general public",
         b"released under", *{line.split(" | ")[2].encode() for line in TEXTS.strip().splitlines()})


def scan_text(text: bytes | None) -> dict:
    """What one text says about its licence."""
    words = lower_words(text)
    line = b" " + b" ".join(words) + b" "
    places, found = [], []
    if any(sign in line for sign in SIGNS):
        places, found = phrase_places(line), detections(line)
    base = {label for _, _, label in places}
    found.sort()
    first_words = words_before(line, [start for start, _, _, _ in found])
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": places[0][0] if places else None,
        "last_word": places[-1][0] if places else None,
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {label for _, _, label, _ in found})),
        "score": max([PHRASE_SCORE if places else 0.0, *(score for _, _, _, score in found)]),
        "detections": [
            {"label": label, "first_word": first - 1, "words": line.count(b" ", start, end) + 1}
            for first, (start, end, label, _) in zip(first_words, found)
        ],
    }


FIELDS = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("detections", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())]))),
])
SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, detections array<struct<label string, first_word long, words long>>"
)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and what its whole text says.

    ``labels`` joins the distinct labels of phrases and rules, ``score`` is
    the strength of the best evidence (0 without any), and ``detections``
    lists the accepted rule matches by word position.  A null or empty text
    has no words and no labels.  Repeated rows and null keys are kept as they
    are; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.RecordBatch.from_pylist([scan_text(t) for t in batch["text"].to_pylist()], schema=FIELDS)
            yield pa.RecordBatch.from_arrays([batch["key"], *found.columns], names=["key", *FIELDS.names])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scan, f"key {kind}, {SCHEMA}").withColumnRenamed("key", key)


def document_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
