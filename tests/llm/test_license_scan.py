import random
import re

import pytest

from repopulse.llm import license_scan
from tests.llm.rows import docs, odd_docs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    """Fixed phrases found by comparing word lists."""
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = sorted(
        (i, label)
        for phrase, label in license_scan.PHRASES.items()
        for i in range(len(words))
        if words[i:i + phrase.count(" ") + 1] == phrase.split()
    )
    return (
        len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
        ",".join(sorted({label for _, label in places})),
    )


def test_phrases_match_word_by_word_search(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    extra = docs(spark, ["cc by cc-by CC  BY", "ALL RIGHTS\nreserved", "accc by", "é cc by"], first_id=10**9)
    table = table.union(extra.select("doc_id", "text"))
    texts = {r.doc_id: r.text for r in table.collect()}
    for r in license_scan.scan_licenses(table).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(texts[r.doc_id])
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
    ("Licensed under the Apache License, Version 2.0.", "apache-2.0"),
    ("Released under the MIT license; docs under CC BY-SA 4.0", "cc-by,cc-by-sa,mit"),
    ("GNU General Public License v3", "gpl,gpl-3.0"),
    ("the patch was permitted by the author", ""),
])
def test_better_rules_suppress_what_they_contain(text, labels):
    assert license_scan.scan_text(text.encode())["labels"] == labels


def test_hundreds_of_rules_each_with_a_keyword():
    assert len(license_scan.rules()) > 200
    assert all(rule.keywords for rule in license_scan.rules())


def test_odd_rows(spark):
    table = odd_docs(spark)
    found = license_scan.scan_licenses(table)
    assert found.count() == table.count()
    assert found.where("doc_id in (1, 2, 3)").where("n_words = 0 and labels = '' and score = 0").count() == 3
    assert license_scan.scan_licenses(table.limit(0)).count() == 0


@pytest.mark.parametrize("text, label", [
    ("BSD 3-Clause License", "bsd-3-clause"), ('The BSD 2-Clause "Simplified" License', "bsd-2-clause"),
    ("Licensed under Apache 2.0.", "apache-2.0"), ("Released under MIT", "mit"), ("Released under MIT-0", "mit-0"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice appears", "isc"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("Redistribution and use in source and binary forms, " + "with conditions " * 30 + "endorse or promote products", "bsd-3-clause"),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
     "the Free Software Foundation, either version 3 of the License", "gpl-3.0"),
])
def test_usual_notices_and_licence_texts(text, label):
    found = license_scan.scan_text(text.encode())
    assert {d["label"] for d in found["detections"]} == {label} and found["score"] >= 0.5


def test_detections_match_a_plain_search_for_containment():
    parts = ["licensed under the apache license version 2 0", "mit license", "gnu general public license v3", "bsd 3 clause license",
             "spdx license identifier mit", "apache", "and the", "released under the mit license"]
    rng = random.Random(4)
    for _ in range(40):
        line = f" {' '.join(rng.choice(parts) for _ in range(12))} ".encode()
        kept = []
        for rule in license_scan.rules():
            if any(keyword in line for keyword in rule.keywords):
                for start, end in [m.span() for m in rule.pattern.finditer(line)]:
                    if not any(a <= start and end <= b for a, b, _, _ in kept):
                        kept.append((start, end, rule.label, rule.score))
        assert license_scan.detections(line) == kept
