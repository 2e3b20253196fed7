"""Copies are unchanged or not there at all."""

import io

import pytest

from repopulse.sources import fetch


class Response(io.BytesIO):
    """Stands in for an HTTP response with an announced length."""

    def __init__(self, body: bytes, length: int):
        super().__init__(body)
        self.headers = {"Content-Length": str(length)}


@pytest.mark.parametrize("length, landed", [(5, True), (9, False)])
def test_cut_off_body_leaves_no_file(monkeypatch, tmp_path, length, landed):
    monkeypatch.setattr(fetch, "_open_source", lambda base, name: Response(b"bytes", length))
    assert fetch._copy_one("http://source", str(tmp_path), "a.gz") == (landed, 5 if landed else None)
    assert [(p.name, p.read_bytes()) for p in tmp_path.iterdir()] == ([("a.gz", b"bytes")] if landed else [])
