"""Tests for catalog tables: safe overwrites, attached external files and layer naming."""

import pytest
from pyspark.errors import PySparkException

from twinsift.sources import lakehouse
from twinsift.sources.lakehouse import Lakehouse, Table


def ids(table):
    return sorted(row.id for row in table.read().collect())


@pytest.mark.parametrize("catalog", ["", None, "a.b", "x; DROP"])
def test_rejects_missing_or_invalid_catalog_name(spark, catalog):
    with pytest.raises(ValueError, match="catalog name"):
        Lakehouse(spark, catalog)


def test_spark_catalog_uses_three_part_table_names(spark, tmp_path):
    house = Lakehouse(spark, "spark_catalog")
    house.create_layers(str(tmp_path / "it's here"))
    table = house.gold("numbers")
    table.overwrite(spark.range(1))
    table.overwrite(spark.range(2))
    assert table.name == "spark_catalog.gold.numbers" and ids(table) == [0, 1]
    assert [path.name for path in (tmp_path / "it's here" / "gold").iterdir()] == [
        "numbers"
    ]


def test_table_can_be_overwritten_from_itself(spark, house):
    table = house.silver("numbers")
    table.overwrite(spark.range(3), stamp="first")
    table.overwrite(table.read().selectExpr("id + 10 AS id"), stamp="second")
    assert (ids(table), table.stamp()) == ([10, 11, 12], "second")


def test_failed_overwrite_preserves_existing_rows(spark, house):
    table = house.silver("numbers")
    table.overwrite(spark.range(3), stamp="first")
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    assert (ids(table), table.stamp()) == ([0, 1, 2], "first")


def test_overwrite_interrupted_before_rename_is_recovered(spark, house, monkeypatch):
    table = house.silver("numbers")
    table.overwrite(spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_promote_successor", lambda _: 1 / 0)
        table.overwrite(spark.range(1))
    assert ids(table) == [0]


def test_attached_files_are_never_modified(spark, house, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "given"))
    original_files = sorted((tmp_path / "given").iterdir())
    tables = [house.bronze(name) for name in ("appended", "overwritten", "dropped")]
    for table in tables:
        table.attach(str(tmp_path / "given"), spark.range(0).schema)
    tables[0].append(spark.range(5, 6))
    tables[1].overwrite(spark.range(1))
    tables[2].drop()
    assert (ids(tables[0]), ids(tables[1]), tables[2].exists()) == (
        [0, 1, 5],
        [0],
        False,
    )
    assert sorted((tmp_path / "given").iterdir()) == original_files


def test_partitioned_table_supports_appends_and_emptying_partitions(
    spark, house, monkeypatch
):
    monkeypatch.setattr(lakehouse, "PART_BYTES", 400)
    table = house.silver("numbers")
    table.overwrite(spark.range(20))
    table.replace_rows(spark.range(3), spark.range(1), stamp="it's cut")
    table.append(spark.range(20, 22))
    assert all(lakehouse.PARTITION_COLUMN in path for path in table.read().inputFiles())
    assert (table.read().columns, ids(table)) == (["id"], [0, *range(3, 22)])
    table.replace_rows(spark.range(21), spark.range(0), stamp="it's emptied")
    assert (ids(table), table.stamp()) == ([21], "it's emptied")
