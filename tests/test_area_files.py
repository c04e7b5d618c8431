"""Tests for the number of files the geohash job writes per city partition."""

from pyspark.sql import functions as F

from tests.comparing import list_data_files, collect_sorted_rows
from tests.rows import create_df, make_restaurant, make_weather_reading
from tillcast.jobs.areas import read_area_weather, write_area_weather


def test_multi_area_city_partition_has_one_file_unless_large(spark, tmp_path):
    cities = ["Small", *["Large"] * 40]
    restaurants = [
        make_restaurant(city=city, lat=float(lat))
        for city in cities
        for lat in range(20)
    ]
    readings_df = create_df(
        spark, "weather", [make_weather_reading(lat=float(lat)) for lat in range(20)]
    )
    weather_df = readings_df.withColumn(
        "copy", F.expr("explode(sequence(1, 600))")
    ).drop("copy")
    write_area_weather(
        create_df(spark, "restaurants", restaurants), weather_df, str(tmp_path)
    )
    city_counts_df = read_area_weather(spark, str(tmp_path)).groupBy("city").count()
    assert collect_sorted_rows(city_counts_df) == [
        ("Large", 480_000),
        ("Small", 12_000),
    ]
    assert len(list_data_files(tmp_path, "*/city=Small")) == 1
    assert len(list_data_files(tmp_path, "*/city=Large")) > 1
