"""CSV files read in blocks give the rows that one task reads from the whole file."""

import random

import pytest

from textsieve.sources import loading
from textsieve.sources.csv_records import csv_records, read_csv_in_blocks


def quoted(text):
    return '"' + text.replace('"', '""') + '"'


def made_up_file(seed):
    """Fields made of what makes CSV hard: line breaks, quotes, commas, and both together."""
    dice = random.Random(seed)
    bits = ["\n", "\r\n", '"', ",", '",', '"\n', ",\n", "word", " ", "é", '""', "\n\n", "x,y\n", "a b c"]
    rows = []
    for i in range(400):
        fields = ["".join(dice.choice(bits) for _ in range(dice.randrange(12))) for _ in range(2)]
        rows.append(",".join([str(i), *(quoted(f) if dice.random() < 0.8 or set(f) & set('",\r\n') else f for f in fields)]))
    end = dice.choice(["\n", "\r\n"])
    return end.join(["id,a,b", *rows]) + end * (seed % 2)


@pytest.fixture
def small_blocks(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "700")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("seed", range(4))
def test_blocks_give_the_rows_of_the_whole_file(spark, tmp_path, small_blocks, monkeypatch, seed):
    for part in range(2):
        (tmp_path / f"{part}.csv").write_text(made_up_file(10 * seed + part), encoding="utf-8", newline="")
    options = {"escape": '"', "multiLine": "true"}
    whole = spark.read.options(header="true", **options).csv(str(tmp_path))
    found = read_csv_in_blocks(spark, str(tmp_path), whole.columns, options)
    assert found.columns == whole.columns
    order = lambda rows: sorted(map(tuple, rows), key=str)
    for got, want in zip(order(found.collect()), order(whole.collect()), strict=True):
        assert got == want
    monkeypatch.setattr(loading, "LARGE_FILE_BYTES", 1000)
    assert order(loading.read_csv_source(spark, str(tmp_path)).collect()) == order(found.collect())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10


def test_quotes_within_unquoted_fields_are_text(spark, tmp_path, small_blocks):
    # Made-up sizes in inches: an odd quote must not join the lines after it.
    lines = ["id,text", *[f'{i},a 5" pipe' if i % 3 == 0 else f'{i},"two\nlines"' for i in range(200)]]
    (tmp_path / "pipes.csv").write_text("\n".join(lines))
    assert csv_records(spark, str(tmp_path / "pipes.csv")).where("not header").count() == 200
