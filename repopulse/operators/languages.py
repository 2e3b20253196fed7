"""Repository languages: unnesting the snapshot and joining it to events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repo_languages(langs: DataFrame) -> DataFrame:
    """One row per element of each repository's language array.

    NULL and empty arrays give no row (``explode``, not ``explode_outer``);
    elements with a NULL name give a NULL ``language_name``; repeats stay.
    """
    return langs.select("repo_name", F.explode("language").alias("lang")).select(
        "repo_name", F.col("lang.name").alias("language_name")
    )


def events_with_languages(flat: DataFrame, languages: DataFrame) -> DataFrame:
    """Each event with its repository's languages by exact, case-sensitive name.

    A left join: an event without a match keeps one row with a NULL
    language.  Adaptive execution chooses broadcast or sort-merge from the
    runtime size of the language side and splits a skewed hot repository.
    """
    right = languages.select("repo_name", "language_name")
    return flat.select("id", "created_at", "repo_name", "repo_id").join(right, "repo_name", "left").select(
        "id", "created_at", "repo_name", "repo_id", "language_name"
    )


def named_languages(languages: DataFrame) -> DataFrame:
    """Distinct (repository, language) pairs with a non-NULL language name.

    Repeated snapshot rows cannot change a distinct count, so dropping them
    before a join shrinks its fan-out.
    """
    return languages.where(F.col("language_name").isNotNull()).select("repo_name", "language_name").distinct()
