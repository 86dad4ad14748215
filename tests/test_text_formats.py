"""Text readers: files are generated in a scratch folder and read back."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from quarry.__main__ import main
from quarry.operators import graph
from quarry.sources import text_formats as tf


def write(folder, name, text, encoding="utf-8"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


def test_people_round_trip(spark, scratch):
    # People, titles and readings in these files are made up for the test.
    path = write(scratch, "people.csv", "0,Ada,19,4\n1,Bo,33,250,extra\n")
    got = [tuple(r) for r in tf.read_people(spark, path).orderBy("person_id").collect()]
    assert got == [(0, "Ada", 19, 4), (1, "Bo", 33, 250)]


def test_people_bad_number_fails(spark, scratch):
    path = write(scratch, "bad.csv", "1,Ada,x,4\n")
    with pytest.raises(PySparkException):
        tf.read_people(spark, path).collect()


@pytest.mark.parametrize("sep", ["\t", "::"])
def test_ratings_round_trip(spark, scratch, sep):
    path = write(scratch, f"ratings{len(sep)}.txt", sep.join(["7", "2", "4", "900000000"]) + "\n" + sep.join(["8", "3", "3.5", "900000001"]) + "\n")
    got = [(r.user_id, r.movie_id, r.rating, int(r.rated_at.timestamp())) for r in tf.read_ratings(spark, path, sep).orderBy("user_id").collect()]
    assert got == [(7, 2, 4.0, 900000000), (8, 3, 3.5, 900000001)]


def test_titles_windows_1250(spark, scratch):
    text = '2|Łódź (1990)|x\n3\n4|\n5||x\n6|"Q" z\n'
    path = write(scratch, "titles.item", text, encoding="cp1250")
    got = [tuple(r) for r in tf.read_titles(spark, path, "|").orderBy("movie_id").collect()]
    assert got == [(2, "Łódź (1990)"), (5, ""), (6, '"Q" z')]
    path2 = write(scratch, "movies.dat", "2::Tide: Part II::x\n", encoding="cp1250")
    assert [tuple(r) for r in tf.read_titles(spark, path2, "::").collect()] == [(2, "Tide: Part II")]


def test_weather_and_purchases(spark, scratch):
    w = write(scratch, "w.csv", "S1,20240102,TMIN,-75,,\n")
    assert [tuple(r) for r in tf.read_weather(spark, w).collect()] == [("S1", "20240102", "TMIN", -75.0)]
    p = write(scratch, "p.csv", "4,17,12.50\n")
    assert [tuple(r) for r in tf.read_purchases(spark, p).collect()] == [(4, 17, 12.5)]


def test_graph_text_files(spark, scratch):
    g = write(scratch, "graph.txt", "5 8 9 8 \n5 5\n6\n")
    n = write(scratch, "names.txt", '5 "GREY HERON"\n6 ""\n')
    adj = graph.parse_adjacency(tf.read_appearance_lines(spark, g))
    assert sorted(tuple(r) for r in graph.node_degrees(adj).collect()) == [(5, 4), (6, 0)]
    assert [(r.node_id, r.name) for r in graph.parse_names(tf.read_name_lines(spark, n)).collect()] == [(5, "GREY HERON")]


def test_corpus_lines(spark, scratch):
    c = write(scratch, "book.txt", "one two\n\nthree\n")
    assert [r.text for r in tf.read_corpus(spark, c).orderBy("line_no").collect()] == ["one two", "", "three"]


def test_ratings_without_a_time_field(spark, scratch):
    path = write(scratch, "three.txt", "7\t2\t4\n")
    assert [(r.user_id, r.movie_id, r.rating, r.rated_at) for r in tf.read_ratings(spark, path).collect()] == [(7, 2, 4.0, None)]


def test_short_people_line_fails(spark, scratch):
    path = write(scratch, "short.csv", "1,Ada\n")
    with pytest.raises(PySparkException):
        tf.read_people(spark, path).collect()


def test_command_line_runs_jobs_on_text_files(spark, scratch, capsys):
    # People, ratings and titles are made up for the test.
    people = write(scratch, "people.csv", "0,Ada,19,4\n1,Bo,19,7\n")
    assert main(["run", "friends_by_age", "--text", f"people={people}"]) == 0
    assert "|19 |5" in capsys.readouterr().out
    ratings = write(scratch, "ratings.dat", "".join(f"{u}::{m}::{u % 3 + 2}::900000000\n" for u in range(9) for m in (1, 2)))
    titles = write(scratch, "movies.dat", "1::Łódź::Drama\n2::Tide: Part II::Comedy\n", encoding="cp1250")
    data = os.path.join(scratch, "tables")
    texts = ["--text", f"movie_ratings={ratings}", "--text", f"movie_titles={titles}", "--sep", "::", "--data", data]
    assert main(["run", "similar_movies", *texts, "--param", "target=2", "--param", "min_pairs=5"]) == 0
    assert "Łódź" in capsys.readouterr().out
    assert main(["run", "genre_popularity", "--data", data]) == 0
    assert "Comedy" in capsys.readouterr().out
