"""Archive-feed reports against SQL, and line classifications against plain Python."""

import pytest


def test_gzip_members_empty_files_and_truncation(spark, workdir):
    import gzip as gz
    from pathlib import Path

    from repopulse.sources import archive

    # Made-up archive files for the test.
    two = Path(workdir) / "2020-03-01-0.json.gz"
    two.write_bytes(gz.compress(b'{"type":"A"}\n') + gz.compress(b'{"type":"B"}\n{"type":"C"}\n'))
    empty = Path(workdir) / "2020-03-01-1.json.gz"
    empty.write_bytes(gz.compress(b""))
    lines = archive.read_lines(spark, [str(two), str(empty)])
    assert sorted(r.type for r in archive.ndjson_scan(lines).collect()) == ["A", "B", "C"]
    cut = Path(workdir) / "2020-03-01-2.json.gz"
    cut.write_bytes(gz.compress(b'{"type":"A"}\n' * 1000)[:40])
    with pytest.raises(Exception):
        archive.read_lines(spark, [str(cut)]).collect()


def test_scan_fails_naming_the_file_with_a_cut_line(spark, workdir):
    import gzip as gz
    from pathlib import Path

    from repopulse.sources import archive

    # A deliberately cut-off record, made up for the test.
    bad = Path(workdir) / "2020-03-02-5.json.gz"
    bad.write_bytes(gz.compress(b'{"type":"A"}\n{"type":"B","repo":{"id":1\n'))
    with pytest.raises(Exception, match="2020-03-02-5.json.gz"):
        archive.ndjson_scan(archive.read_lines(spark, [str(bad)])).count()
