"""Seeded splits and positions, and file ingest with explicit schemas and quarantine."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablelearn.operators.sampling import keyed_split, seeded_positions
from tablelearn.sources import files
from tablelearn.workspace import read_table
from tablelearn.workspace import FIT_PARTITIONS, dealt_by_key


def test_keyed_split_is_per_pair_and_near_share(spark, sf001):
    ratings = read_table(spark, sf001, "movie_ratings")
    split = keyed_split(ratings, ["user_id", "movie_id"], 0.2, 1)
    per_pair = split.groupBy("user_id", "movie_id").agg(F.countDistinct("is_test").alias("sides"))
    assert per_pair.filter("sides > 1").count() == 0
    share = per_pair.join(split.select("user_id", "movie_id", "is_test").distinct(), ["user_id", "movie_id"]).agg(
        F.avg(F.col("is_test").cast("double"))
    ).first()[0]
    assert abs(share - 0.2) <= 0.01
    again = keyed_split(ratings.repartition(7), ["user_id", "movie_id"], 0.2, 1)
    assert again.exceptAll(split).count() == 0


def test_seeded_positions_dense_and_partition_independent(spark):
    df = spark.range(0, 3001).withColumnRenamed("id", "k")
    a = {r.k: r.p for r in seeded_positions(df, ["k"], 5, "p").collect()}
    b = {r.k: r.p for r in seeded_positions(df.repartition(11), ["k"], 5, "p", buckets=3).collect()}
    assert sorted(a.values()) == list(range(3001))
    assert a == b
    c = {r.k: r.p for r in seeded_positions(df, ["k"], 6, "p").collect()}
    assert c != a


def test_csv_round_trip_keeps_quotes_commas_and_blanks(spark, tmp_path):
    # Made-up catalogue rows with the quoting cases RFC 4180 must carry.
    rows = [
        (1, 'Say "Hi", Bob (1999)', "Comedy|Drama"),
        (2, "Tide Returns, The (1990) ", "Drama|"),
        (3, "  Leading blanks", "(no genres listed)"),
        (4, "", "Action"),
        (5, "Dup", "A"),
        (5, "Dup again", "B"),
        (None, "No id (2000)", "C"),
    ]
    df = spark.createDataFrame(rows, "movie_id long, title string, genres string")
    files.write_csv(df, str(tmp_path / "raw"))
    clean = files.ingest_movies_csv(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    got = {r.movie_id: (r.title, r.genres, r.year, r.genre_list) for r in clean.collect()}
    assert got == {
        1: ('Say "Hi", Bob (1999)', "Comedy|Drama", 1999, ["Comedy", "Drama"]),
        2: ("Tide Returns, The (1990) ", "Drama|", None, ["Drama", ""]),
        3: ("  Leading blanks", "(no genres listed)", None, ["(no genres listed)"]),
        4: ("", "Action", None, ["Action"]),
    }
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert sorted(r.reason for r in quarantine.collect()) == ["missing_id", "repeated_id", "repeated_id"]


def test_ratings_quarantine_reasons(spark, tmp_path):
    rows = [(1, 1, 4.0, 10), (1, 1, None, 10), (1, 1, float("nan"), 10), (1, 1, 4.7, 10), (None, 1, 4.0, 10), (2, 3, 0.5, None)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_epoch long")
    files.write_csv(df, str(tmp_path / "raw"))
    clean = files.ingest_ratings_csv(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert [(r.user_id, r.rating) for r in clean.collect()] == [(1, 4.0)]
    reasons = sorted(r.reason for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect())
    assert reasons == ["bad_rating", "missing_key", "missing_key", "nan_rating", "null_rating"]


def test_rows_with_missing_or_surplus_fields_go_to_quarantine(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("user_id,movie_id,rating,rated_epoch\n1,2,4.0,10\n1,3,4.0,10,99\n1,4,4.0\n")
    clean = files.ingest_ratings_csv(spark, str(tmp_path / "ratings.csv"), str(tmp_path / "ratings"))
    assert [r.movie_id for r in clean.collect()] == [2]
    assert spark.read.parquet(str(tmp_path / "ratings" / "quarantine")).count() == 2
    (tmp_path / "pixels.csv").write_text("1,0,5,255,0\n2,0,5,255,0,7,7\n3,0,5\n")
    packed = files.ingest_pixels_csv(spark, str(tmp_path / "pixels.csv"), str(tmp_path / "pixels"), n=4)
    assert [r.image_id for r in packed.collect()] == [1]
    refused = spark.read.parquet(str(tmp_path / "pixels" / "quarantine")).collect()
    assert {r.image_id: r.malformed for r in refused} == {2: True, 3: True}


def test_rows_for_a_fit_are_dealt_alike(spark):
    rows = spark.range(500).withColumn("x", F.col("id") % 7)
    layouts = [dealt_by_key(rows.repartition(n), "id").rdd.glom().collect() for n in (1, 9)]
    assert layouts[0] == layouts[1] and len(layouts[0]) == FIT_PARTITIONS


def test_pixel_ingest_quarantines_missing_and_out_of_range(spark, tmp_path):
    width = 4
    schema = "image_id long, " + ", ".join(f"px{i} int" for i in range(width))
    df = spark.createDataFrame([(1, 0, 5, 255, 0), (2, 0, None, 3, 0), (3, -1, 256, 0, 0)], schema)
    files.write_csv(df, str(tmp_path / "raw"), header=False)
    packed = files.ingest_pixels_csv(spark, str(tmp_path / "raw"), str(tmp_path / "out"), n=width)
    assert [(r.image_id, r.pixels) for r in packed.collect()] == [(1, [0, 5, 255, 0])]
    q = {r.image_id: (r.missing, r.out_of_range) for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert q == {2: (1, 0), 3: (0, 2)}


def test_text_files_keep_blank_lines(spark, tmp_path):
    # Made-up message lines.
    (tmp_path / "spam.txt").write_text("WIN now\n\n   \nfree prize\n", encoding="utf-8")
    (tmp_path / "ham.txt").write_text("see you\n", encoding="utf-8")
    df = files.read_message_files(spark, {"spam.txt": str(tmp_path / "spam.txt"), "ham.txt": str(tmp_path / "ham.txt")})
    got = sorted((r.source_file, r.value) for r in df.collect())
    assert got == [("ham.txt", "see you"), ("spam.txt", ""), ("spam.txt", "   "), ("spam.txt", "WIN now"), ("spam.txt", "free prize")]
