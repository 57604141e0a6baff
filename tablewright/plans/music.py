"""Music track releases: genre defaults, release calendar, published artists and top genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import month_start, parse_date
from tablewright.operators import distinct_values, fill, top_groups
from tablewright.sources import read_export

PUBLISHED = "Published"
DEFAULT_GENRE = "Uncategorized"

TRACK_EXPORT = {
    "track_id": "string",
    "artist_name": "string",
    "genre": "string",
    "release_date": parse_date,
    "status": "string",
    "stream_count": "long",
}


def load_music_tracks(spark: SparkSession, path: str) -> DataFrame:
    """CSV tracks with ``release_date`` parsed."""
    return read_export(spark, path, TRACK_EXPORT)


def fill_missing_genre(df: DataFrame) -> DataFrame:
    """A NULL genre becomes ``Uncategorized``."""
    return fill(df, {"genre": DEFAULT_GENRE})


def add_release_calendar(df: DataFrame) -> DataFrame:
    """``release_year``, ``release_month`` and the month's first instant ``release_month_start``."""
    return df.withColumns(
        {
            "release_year": F.year("release_date"),
            "release_month": F.month("release_date"),
            "release_month_start": month_start("release_date"),
        }
    )


def unique_published_artists(df: DataFrame) -> DataFrame:
    """Sorted distinct artists with a Published track."""
    return distinct_values(df, "artist_name", F.col("status") == PUBLISHED)


def top_n_genres_by_streams(df: DataFrame, n: int) -> DataFrame:
    """Among Published tracks, the ``n`` genres with the most streams (ties to the smaller genre)."""
    published = df.filter(F.col("status") == PUBLISHED)
    return top_groups(published, ["genre"], F.sum("stream_count"), "total_streams", n)
