import pytest
from pyspark.sql import functions as F

from tessera.plans import indicators as I
from tessera.sources.columnar import column_schema, columns_of_rows, rows_of_columns
from tessera.sources.versions import has_version, read_latest, write_version


def test_tables_stored_by_column_come_back_as_rows(spark, tmp_path):
    # Made-up cells: twelve rows with gaps, marks and no-break spaces.
    rows = [(f"n{i}\u00a0[n {i}]", None if i % 3 == 0 else str(i)) for i in range(12)]
    table = spark.createDataFrame([(1, rows), (2, []), (3, [("é", None)])], "id int, rows array<struct<a: string, b: string>>")
    table.select("id", columns_of_rows(F.col("rows"), ["a", "b"]).alias("t")).write.json(str(tmp_path / "t"))
    names = ["a", "b", "c"]
    back = spark.read.schema(f"id int, t {column_schema(names)}").json(str(tmp_path / "t"))
    got = {r.id: [tuple(x) for x in r.rows] for r in back.select("id", rows_of_columns(F.col("t"), names).alias("rows")).collect()}
    assert got == {1: [(i, a, b, None) for i, (a, b) in enumerate(rows)], 2: [], 3: [(0, "é", None, None)]}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_stored_extracts_give_the_refined_rows_again(spark, request, data, tmp_path):
    d = request.getfixturevalue(data)
    expected = sorted(map(tuple, I.gdp_refine(spark, d).collect()), key=repr)
    place = str(tmp_path / "extracts")
    assert sorted(map(tuple, I.gdp_stored_transform(spark, d, place).collect()), key=repr) == expected
    again = I.transform_stored_extracts(spark, place)
    assert sorted(map(tuple, again.collect()), key=repr) == expected
    assert all(place in file for file in again.inputFiles())


def test_readers_find_the_last_complete_version(spark, tmp_path):
    place = str(tmp_path / "table")
    assert not has_version(spark, place)
    with pytest.raises(FileNotFoundError):
        read_latest(spark, place)
    write_version(spark.range(3), place)
    # A write that failed half-way leaves a folder without the marker of a complete one.
    (tmp_path / "table" / "v2").mkdir()
    assert read_latest(spark, place).count() == 3
    write_version(read_latest(spark, place).union(spark.range(2)), place)
    assert read_latest(spark, place).count() == 5
