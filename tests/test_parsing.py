"""Text and keys that almost look right."""

from pyspark.sql import functions as F

from salesmart.functions.dates import date_of_key, parse_us_date
from salesmart.functions.parsing import parse_int, parse_money


def test_numbers_and_dates_end_with_their_last_digit(spark):
    rows = spark.createDataFrame([("12.50",), ("12.50\n",), ("7",), ("7\n",), ("1/5/2021",), ("1/5/2021\n",)], "t string")
    parsed = rows.select(parse_money(F.col("t")), parse_int(F.col("t")), parse_us_date(F.col("t"))).collect()
    found = [[None if value is None else str(value) for value in row] for row in parsed]
    assert found == [
        ["12.5000", None, None],
        [None, None, None],
        ["7.0000", "7", None],
        [None, None, None],
        [None, None, "2021-01-05"],
        [None, None, None],
    ]


def test_only_eight_digits_spell_a_date(spark):
    keys = [(20200101,), (202001015,), (101,), (20200230,), (-20200101,), (None,)]
    days = spark.createDataFrame(keys, "k int").select(date_of_key(F.col("k"))).collect()
    assert [str(row[0]) for row in days] == ["2020-01-01", "None", "None", "None", "None", "None"]
