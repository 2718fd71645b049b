"""Raw export and product files, made up for the tests."""

import os

import pytest
from orderwash.sources import lines, products


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of 100 bytes and written by several tasks, as large ones are."""
    settings = {"files.maxPartitionBytes": "100", "files.openCostInBytes": "1", "adaptive.coalescePartitions.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set("spark.sql." + key, value)
    yield
    for key in settings:
        spark.conf.unset("spark.sql." + key)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_staged_file_is_written_and_read_in_ranges(spark, small_blocks, tmp_path):
    expected = [(f"f{f}/x=1 {f}.txt", i, f"line {i} of {f}" if i % 7 else "") for f, n in ((0, 3000), (1, 1), (2, 40)) for i in range(1, n + 1)]
    table = spark.createDataFrame(expected, "file_name string, line_no long, line string").repartition(7)
    path = str(tmp_path / "staged")
    lines.write_staged_lines(table, path)
    assert rows(lines.read_staged_lines(spark, path)) == sorted(expected)
    parts = [f for _, _, names in os.walk(path) for f in names if f.startswith("part-")]
    assert len(parts) > 3, "a large file is written by several tasks"


def test_product_file_with_untidy_header(spark, tmp_path):
    write(f"{tmp_path}/p.csv", ' pcode ,Supplier,extra,id,Type,PRICE\n"AB1"," X, ""Y""\nZ ",1,7,Toys,2.50\n"",,,8,"",\n')
    got, missing = products.read_products(spark, f"{tmp_path}/p.csv")
    assert missing == ["DESCRIP", "COST"]
    assert [tuple(map(str, r)) for r in got.orderBy("ID").collect()] == [
        ("7", "Toys", "None", "2.50", "None", "AB1", ' X, "Y"\nZ '), ("8", "None", "None", "None", "None", "None", "None")]
    write(f"{tmp_path}/q.csv", "id,type\n1,2\n")
    with pytest.raises(ValueError, match="PCODE"):
        products.read_products(spark, f"{tmp_path}/q.csv")
