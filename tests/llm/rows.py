"""Small document rows with the odd cases every operator has to take."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, texts, first_id: int = 0, source: str = "web", lang: str = "en"):
    """One document per text, numbered from ``first_id``."""
    return spark.createDataFrame(
        [(first_id + i, t, lang, source, len(t) if t is not None else None) for i, t in enumerate(texts)], DOCS
    )


def odd_docs(spark):
    """Null and empty texts, a very long one, repeated rows, null keys and columns."""
    long = "Ein langer Text, der nie endet. " * 20_000
    rows = [
        (1, None, "en", "a", None), (2, "", "en", "a", 0), (3, " \t\n ", None, None, 4), (4, long, "de", "b", len(long)),
        (5, "same text twice in the table", "en", "a", 28), (6, "same text twice in the table", "en", "a", 28),
        (7, "one", "en", None, 3), (7, "one", "en", None, 3), (None, "a row without a key", "en", "a", 19),
    ]
    return spark.createDataFrame(rows, DOCS)
