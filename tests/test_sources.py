"""Reading and writing sources: CSV round trip with awkward text, declared schemas, missing sources."""

import os
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from starforge.sources import io
from starforge.sources.schemas import SOURCE_NAMES, source_schema


def test_csv_round_trip_keeps_text_and_types(spark, tmp_path):
    path = tmp_path / "address.csv"
    # made-up addresses for the test: a quoted comma, a doubled quote, an id written as 3.0, a leading zero
    path.write_text(
        'province_id,address_id,line1,line2,city,postal_code,country_code\n'
        '3.0,1,"Calle 1, piso 2","dice ""hola""",Ciudad,01234,AR\n'
        ',2,Sin provincia,,Otra,00010,\n',
        encoding="utf-8",
    )
    df = io.csv_scan(spark, str(path), source_schema("address"))
    rows = {r["address_id"]: r for r in df.collect()}
    assert df.columns == [f.name for f in source_schema("address").fields]
    assert rows[1]["province_id"] == 3 and rows[1]["line1"] == "Calle 1, piso 2"
    assert rows[1]["line2"] == 'dice "hola"' and rows[1]["postal_code"] == "01234"
    assert rows[2]["province_id"] is None and rows[2]["line2"] is None and rows[2]["country_code"] is None
    out = str(tmp_path / "out")
    io.write_table(df, out, fmt="csv")
    back = io.csv_scan(spark, out, source_schema("address"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_multiline_csv(spark, tmp_path):
    path = tmp_path / "nps_response.csv"
    # made-up survey comment with an embedded newline
    path.write_text('nps_id,responded_at,channel_id,customer_id,score,comment\n'
                    '1,2024-01-01 10:00:00,1,5,9,"muy bien\ngracias"\n', encoding="utf-8")
    df = io.csv_scan(spark, str(path), source_schema("nps_response"), multiline=True)
    assert df.collect()[0]["comment"] == "muy bien\ngracias"


def test_declared_schema_binds_by_name(spark, tmp_path):
    folder = tmp_path / "src"
    folder.mkdir()
    spark.createDataFrame([("OFFLINE", 2, "Shop", "extra")], "code string, channel_id int, name string, x string") \
        .write.parquet(str(folder / "sales_channel.parquet"))
    df = io.read_source(spark, str(folder), "sales_channel")
    assert df.dtypes == [("channel_id", "bigint"), ("code", "string"), ("name", "string")]
    with pytest.raises(io.MissingSourceError):
        io.read_source(spark, str(folder), "province")


def test_row_counts_of_all_sources(spark, sf0001):
    got = {r["table"]: (r["n_rows"], r["n_columns"]) for r in io.extract_sources(spark, sf0001).collect()}
    assert set(got) == set(SOURCE_NAMES)
    assert got["sales_channel"] == (4, 3)
    assert all(n > 0 for n, _ in got.values())


def test_csv_values_that_do_not_fit_are_set_aside(spark, tmp_path):
    text = ('id,note,price,n\n3.0," two\nlines, ""quoted"" ",1.50,7\n2.5,007,1.555,NA\n'
            '9223372036854775808,null,1e3,x\n-4,,2.500,3000000000\n')
    (tmp_path / "t.csv").write_text(text)
    schema = StructType.fromDDL("id bigint, note string, price decimal(18,2), n int")
    rows = io.csv_scan(spark, f"{tmp_path}/t.csv", schema, set_aside=True).collect()
    assert [tuple(r)[:4] for r in rows] == [
        (3, ' two\nlines, "quoted" ', Decimal("1.50"), 7), (None, "007", None, None), (None, None, None, None), (-4, None, Decimal("2.50"), None)]
    assert [[tuple(x) for x in r["set_aside"]] for r in rows] == [
        [], [("id", "2.5"), ("price", "1.555")], [("id", "9223372036854775808"), ("price", "1e3"), ("n", "x")], [("n", "3000000000")]]


def test_a_missing_csv_source_stops_the_load(spark, tmp_path):
    with pytest.raises(io.MissingSourceError):
        io.ingest_csv(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
