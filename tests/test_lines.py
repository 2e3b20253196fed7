"""Which archive lines can be loaded, one made-up line for each case."""

import pytest

from repopulse.sources import archive

CASES = [
    ('{"type":"A","id":"1"}', None),
    ('{"type":"A"}  ', None),
    ('{"type":"A"}\r', None),
    ('{"type":"A","type":"B"}', None),
    ('{"type":"A","created_at":"2020-03-01T05:00:00Z"}', None),
    ('{"type":"A","repo":null,"org":{"id":null}}', None),
    ('{"type":"A","note":"}{"}', None),
    ("", "blank"),
    (" \t ", "blank"),
    ('{"type":"A"}{"type":"B"}', "malformed"),
    ('{"type":"A"},{"type":"B"}', "malformed"),
    ('{"type":"A"}}', "malformed"),
    ('{"type":"A"} x }', "malformed"),
    ('{"type":"A"}] }', "malformed"),
    ('{"type":"A","repo":{"id":1', "malformed"),
    ('["type"]', "malformed"),
    ('"type"', "malformed"),
    ('{"id":"1"}', "no_type"),
    ('{"type":null}', "null_type"),
    ('{"type":null,"repo":{"id":"7"}}', "null_type"),
    ('{"type":"A","id":1}', "bad_field"),
    ('{"type":"A","created_at":"2020"}', "bad_field"),
    ('{"type":"A","created_at":"10:00"}', "bad_field"),
    ('{"type":"A","created_at":"2020-13-01T05:00:00Z"}', "bad_field"),
    ('{"type":"A","created_at":5}', "bad_field"),
    ('{"type":"A","repo":{"id":"7"}}', "bad_field"),
    ('{"type":"A","actor":{"id":1.5}}', "bad_field"),
    ('{"type":"A","org":{"id":99999999999999999999}}', "bad_field"),
    ('{"type":"A","repo":"x"}', "bad_field"),
]


def _lines(spark, texts):
    return spark.createDataFrame([(f"2020-03-01-{i}.json.gz", t) for i, t in enumerate(texts)],
                                 "file_name string, line string")


def test_each_line_gets_its_first_reason(spark):
    got = {r.line: r.reason for r in archive.quarantine_reasons(_lines(spark, [t for t, _ in CASES])).collect()}
    assert got == dict(CASES)


def test_clean_lines_load_and_the_last_of_repeated_keys_counts(spark):
    clean = [t for t, why in CASES if why is None]
    types = [r.type for r in archive.typed_load(_lines(spark, clean)).collect()]
    assert sorted(types) == ["A"] * (len(clean) - 1) + ["B"]


@pytest.mark.parametrize("text", ['{"repo":{"id":"7"}}', '{"type":null,"repo":{"id":"7"}}', '{"type":"A","repo":"x"}'])
def test_a_wrong_field_fails_the_load_naming_the_file(spark, text):
    with pytest.raises(Exception, match="2020-03-01-0.json.gz"):
        archive.typed_load(_lines(spark, [text])).collect()
