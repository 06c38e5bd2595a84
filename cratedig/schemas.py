"""Declared schemas of the input responses and of the fifteen catalog tables."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DecimalType(3, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RESPONSES = _schema(
    ("url", S), ("final_url", S), ("kind", S), ("status", I), ("html", S), ("fetched_at", T.TimestampType())
)

MASTER = _schema(("id_master", L), ("id_artist", L), ("name", S), ("year", I), ("rating", D))
RELEASE = _schema(("id_release", L), ("id_artist", L), ("name", S), ("year", I), ("rating", D))
COMPOSITION = _schema(("id_composition", S), ("id_artist", L), ("name", S), ("length", I))
ARTIST = _schema(("id_artist", L), ("name", S))
NAME_ONLY = _schema(("name", S))
MASTER_RELEASE = _schema(("id_master", L), ("id_release", L))
MASTER_GENRE = _schema(("id_master", L), ("genre_name", S))
MASTER_STYLE = _schema(("id_master", L), ("style_name", S))
MASTER_COMPOSITION = _schema(("id_master", L), ("id_composition", S))
RELEASE_GENRE = _schema(("id_release", L), ("genre_name", S))
RELEASE_STYLE = _schema(("id_release", L), ("style_name", S))
RELEASE_COMPOSITION = _schema(("id_release", L), ("id_composition", S))
CREDIT = _schema(("id_artist", L), ("id_release", L), ("role_name", S))

# Catalog table name -> (schema, key columns or None for "every column", stored file name or None).
# Entity tables keep one row per key; bridges keep stored repeats and add distinct new rows.
CATALOG = {
    "master": (MASTER, ["id_master"], "masters"),
    "release": (RELEASE, ["id_release"], "releases"),
    "composition": (COMPOSITION, ["id_composition"], "tracks"),
    "artist": (ARTIST, ["id_artist"], "artists"),
    "genre": (NAME_ONLY, ["name"], None),
    "style": (NAME_ONLY, ["name"], None),
    "role": (NAME_ONLY, ["name"], None),
    "master_release": (MASTER_RELEASE, None, "master_versions"),
    "master_genre": (MASTER_GENRE, None, "master_genres"),
    "master_style": (MASTER_STYLE, None, "master_styles"),
    "master_composition": (MASTER_COMPOSITION, None, None),
    "release_genre": (RELEASE_GENRE, None, "release_genres"),
    "release_style": (RELEASE_STYLE, None, "release_styles"),
    "release_composition": (RELEASE_COMPOSITION, None, "release_tracks"),
    "credit": (CREDIT, None, "credits"),
}

CATALOG_TABLES = list(CATALOG)
