"""Readers for the stored catalog and the stored crawl responses.

Every table is read with its declared schema, so nothing is inferred and the
parquet scan prunes columns and takes pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedig import schemas

# Stored table file name -> declared schema.
STORED = {
    "responses": schemas.RESPONSES,
    "artists": schemas.ARTIST,
    "masters": schemas.MASTER,
    "releases": schemas.RELEASE,
    "tracks": schemas.COMPOSITION,
    "master_genres": schemas.MASTER_GENRE,
    "master_styles": schemas.MASTER_STYLE,
    "release_genres": schemas.RELEASE_GENRE,
    "release_styles": schemas.RELEASE_STYLE,
    "master_versions": schemas.MASTER_RELEASE,
    "release_tracks": schemas.RELEASE_COMPOSITION,
    "credits": schemas.CREDIT,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_catalog(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One stored table (``masters``, ``release_genres`` ...) with its declared schema."""
    return spark.read.schema(STORED[table]).parquet(table_path(base_dir, table))


def scan_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored fetches: url, final_url, kind, status, html, fetched_at."""
    return scan_catalog(spark, base_dir, "responses")


def stream_responses(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored responses read as a stream of the files under the same path.

    The path is given as a glob so that it may name one parquet file or a folder
    of them; new files that match are picked up as they arrive.
    """
    reader = spark.readStream.schema(schemas.RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(base_dir, "responses") + "*")


class Catalog:
    """Lazy accessors for the stored tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in STORED:
            return scan_catalog(self.spark, self.base_dir, name)
        raise AttributeError(name)


RESPONSE_FORMATS = ("parquet", "json", "orc")


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored fetches from any folder or file of ``fmt`` (parquet, JSON lines or ORC), declared schema.

    JSON timestamps are ISO-8601 text. Write them with microseconds
    (``yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX``), since fetch order decides which page wins.
    """
    if fmt not in RESPONSE_FORMATS:
        raise ValueError(f"format must be one of {RESPONSE_FORMATS}")
    return spark.read.schema(schemas.RESPONSES).format(fmt).load(path)


def read_responses_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The same as a stream of new files arriving under ``path``."""
    if fmt not in RESPONSE_FORMATS:
        raise ValueError(f"format must be one of {RESPONSE_FORMATS}")
    reader = spark.readStream.schema(schemas.RESPONSES).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
