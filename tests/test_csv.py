import os

import pytest

from keycount.sources import csv_io


def test_round_trip_keeps_values(spark, scratch):
    # Made-up rows with the characters CSV handling tends to lose.
    data = [("  lead", "trail  ", "tab\there"), ("q\"uote", "com,ma", "new\nline"), ("", None, "ünï"),
            ("007", "1,5", "back\\slash\"")]
    df = spark.createDataFrame(data, "col1 string, col2 string, col3 string")
    path = os.path.join(scratch, "out")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv_positional(spark, path, ["col1", "col2", "col3"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(data, key=str)


def test_existing_folder_is_an_error_and_untouched(spark, scratch):
    df = spark.createDataFrame([("a", "b", "c")], "col1 string, col2 string, col3 string")
    path = os.path.join(scratch, "exists")
    os.makedirs(path)
    marker = os.path.join(path, "keep.txt")
    open(marker, "w").write("x")
    with pytest.raises(Exception):
        csv_io.write_csv(df, path)
    assert os.listdir(path) == ["keep.txt"]


def test_header_names_and_text_types(spark, scratch):
    path = os.path.join(scratch, "leave.csv")
    with open(path, "w") as f:
        f.write('id,value,days\n0042,"",1,5\n')
    with open(path, "w") as f:
        f.write('id,value,days\n0042,"","1,5"\n 42 ,,n/a\n')
    df = csv_io.read_csv_header(spark, path)
    assert df.columns == ["id", "value", "days"]
    assert {f.dataType.simpleString() for f in df.schema.fields} == {"string"}
    assert sorted(map(tuple, df.collect()), key=str) == sorted([("0042", "", "1,5"), (" 42 ", None, "n/a")], key=str)


def test_positional_first_line_is_data(spark, scratch):
    path = os.path.join(scratch, "pos.csv")
    with open(path, "w") as f:
        f.write("col1,col2,col3\n007,x@y,2\n")
    df = csv_io.read_csv_positional(spark, path, ["col1", "col2", "col3"])
    assert df.count() == 2 and ("007", "x@y", "2") in map(tuple, df.collect())


def test_a_file_without_line_breaks_in_values_is_split(spark, scratch):
    data = [(f"{i:06}", "plain", 'a "quoted", value' if i % 3 else "") for i in range(20_000)]
    names = ["col1", "col2", "col3"]
    df = spark.createDataFrame(data, ", ".join(f"{n} string" for n in names))
    csv_io.write_csv(df.coalesce(1), scratch + "/plain")
    csv_io.write_csv(df.union(df.limit(1).selectExpr("'x'", "'two\nlines'", "'y'")).coalesce(1), scratch + "/broken")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        plain, broken = (csv_io.read_csv_positional(spark, f"{scratch}/{d}", names) for d in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 3 and broken.rdd.getNumPartitions() == 1
        assert sorted(map(tuple, plain.collect())) == data
        assert broken.count() == len(data) + 1 and broken.where("col2 = 'two\nlines'").count() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_carriage_returns_and_windows_line_ends(spark, scratch):
    path = os.path.join(scratch, "win.csv")
    with open(path, "w", newline="") as f:
        f.write("id,value\r\n1,a\r\n2,b\r\n")
    assert csv_io.holds_line_breaks(spark, path)
    assert sorted(map(tuple, csv_io.read_csv_header(spark, path).collect())) == [("1", "a"), ("2", "b")]
