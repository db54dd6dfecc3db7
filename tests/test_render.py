"""The labelled output line."""

from __future__ import annotations

from runtally.functions.lines import bucket_of, bucket_of_local
from runtally.operators.records import render_records


def test_line_format(spark):
    # A made-up record.
    df = spark.createDataFrame(
        [(3, "2021-03-01", "Yerli", "Şişli", "Mecidiyeköy", "S-03", "Metro Girişi", 80, 200)],
        "id int, date string, subscriber_type string, location string, neighborhood string, "
        "location_code string, location_value string, user_count int, total_user_count long",
    )
    (row,) = render_records(df).collect()
    assert row.value == (
        "IbbWifi(id=3, date=2021-03-01, subscriberType=Yerli, location=Şişli, neighborHood=Mecidiyeköy, "
        "locationCode=S-03, locationValue=Metro Girişi, userCount=80, totalUserCount=200)"
    )


def test_nulls_and_quotes_verbatim(spark):
    df = spark.createDataFrame(
        [(None, "", 'a"b', "x, y", "", "", "", None, None)],
        "id int, date string, subscriber_type string, location string, neighborhood string, "
        "location_code string, location_value string, user_count int, total_user_count long",
    )
    (row,) = render_records(df).collect()
    assert row.value == (
        'IbbWifi(id=null, date=, subscriberType=a"b, location=x, y, neighborHood=, '
        "locationCode=, locationValue=, userCount=null, totalUserCount=null)"
    )


def test_buckets(spark):
    df = spark.sql(
        "SELECT timestamp_ntz'2024-03-05 07:59:59.999999' AS local, "
        "to_timestamp('2024-03-05 23:30:00') AS instant"
    )
    (row,) = df.select(bucket_of_local("local").alias("a"), bucket_of("instant", "UTC").alias("b")).collect()
    assert row.a == "2024-03-05--07"
    assert row.b == "2024-03-05--23"
