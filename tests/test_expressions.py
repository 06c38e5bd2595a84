"""Scalar expressions on boundary cases."""

from decimal import Decimal

from pyspark.sql import functions as F

from cratedig.functions import expressions as E


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr("v").alias("r")).first().r


def test_titles(spark):
    t = "Jay-Z - Live at Home at Example"
    assert one(spark, E.master_title, t) == "Z"
    assert one(spark, E.release_title, t) == "Live"
    assert one(spark, E.master_title, "Ana - Ana's Songs at Example") == "Ana's Songs"
    assert one(spark, E.release_title, "Various - Ana's Songs at Example") == "Anas Songs"
    assert one(spark, E.master_title, "A -\n  Spaced\n at X") == "Spaced\n"


def test_release_year(spark):
    assert one(spark, E.release_year, "1999 / 2004") == 2004
    assert one(spark, E.release_year, "12 Mar 1988") == 1988
    assert one(spark, E.release_year, "n/a") is None
    assert one(spark, E.release_year, "1977\n2001 x 2003") == 1977


def test_durations(spark):
    assert one(spark, E.duration_seconds, "3:05") == 185
    assert one(spark, E.duration_seconds, "") is None
    assert one(spark, E.duration_seconds, "1:02:03") == 62
    assert one(spark, E.duration_seconds, "45") is None


def test_ids(spark):
    assert one(spark, E.artist_id, "/artist/12-Name") == 12
    assert one(spark, E.artist_id, "/artist/Various") == 0
    assert one(spark, E.artist_id, "/artist/") == 0
    assert one(spark, E.entity_id, "https://x.test/a/master/10") == 10
    assert one(spark, E.entity_id, "https://x.test/a/master/10?x=1") is None
    assert spark.range(1).select(E.path_segment(F.lit("/track/t1"), 2).alias("r")).first().r == "t1"


def test_rating_and_roles(spark):
    assert one(spark, E.rating, "4.25") == Decimal("4.25")
    assert one(spark, E.rating, "--") is None
    assert one(spark, E.role_name, "Guitar [Lead]") == "Guitar"
    assert one(spark, E.role_name, "Guitar, Vocals") == "Guitar, Vocals"
    assert one(spark, E.strip_quotes, "It's \"On\"") == "Its On"


def test_buckets(spark):
    got = [one(spark, E.length_bucket, v, "v int") for v in (90, 91, 360, 361, None)]
    assert got == ["below90", "below180", "below360", "over360", None]
    assert [one(spark, E.decade, v, "v int") for v in (1987, 2000, None)] == ["1980s", "2000s", None]
    kinds = [one(spark, E.script_kind, v) for v in ("Љубав", "Ωmega", "Ђ", "Čaj", "123", "", None)]
    assert kinds == ["cyrilic", "cyrilic", "latin", "latin", "latin", "latin", None]
    assert [one(spark, E.genre_count_bucket, v, "v long") for v in (1, 2, 3, 4, 9)] == [
        "one_genre", "two_genres", "three_genres", "four_and_more_genres", "four_and_more_genres"]


def test_percent_is_exact_half_up(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (1, 8), (0, 5)], "n long, t long")
    got = [r.p for r in df.select(E.percent_half_up("n", "t").alias("p")).collect()]
    assert got == [Decimal("14.38"), Decimal("33.33"), Decimal("66.67"), Decimal("12.50"), Decimal("0.00")]


def test_options(spark):
    t = "Jay-Z - Live at Home at Example"
    assert spark.range(1).select(E.master_title(F.lit(t), " - ").alias("r")).first().r == "Live"
    assert one(spark, lambda c: E.duration_seconds(c, hours=True), "1:02:03") == 3723
    assert one(spark, lambda c: E.duration_seconds(c, hours=True), "3:05") == 185


def test_insert_if_absent(spark):
    from cratedig.operators.load import insert_if_absent

    stored = spark.createDataFrame([(7, "Ana")], "id_artist long, name string")
    incoming = spark.createDataFrame([(7, "Anna"), (8, "Bob"), (8, "Bo")], "id_artist long, name string")
    assert sorted(tuple(r) for r in insert_if_absent(stored, incoming, ["id_artist"]).collect()) == [(7, "Ana"), (8, "Bo")]
    empty = spark.createDataFrame([], "id_artist long, name string")
    assert insert_if_absent(stored, empty, ["id_artist"]).count() == 1


def test_a_duration_too_long_for_an_int_is_null(spark):
    rows = spark.createDataFrame([("99999999:10",), ("9" * 30 + ":10",), ("3:20",)], "d string")
    assert [r[0] for r in rows.select(E.duration_seconds("d")).collect()] == [None, None, 200]


def test_a_line_break_after_digits_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("x/12", "3:45"), ("x/12\n", "3:45\n")], "url string, duration string")
    assert [tuple(r) for r in df.select(E.entity_id("url"), E.duration_seconds("duration")).collect()] == [(12, 225), (None, None)]


def test_database_tables_have_declared_types_under_either_name():
    from cratedig import schemas
    from cratedig.sources.jdbc import declared_schema

    assert declared_schema("master") == declared_schema("masters") == declared_schema("`catalog`.`Master`") == schemas.MASTER
    assert declared_schema("composition") == schemas.COMPOSITION and declared_schema("visitors") is None
