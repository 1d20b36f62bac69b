"""Range lookups against a plain search; ranges and addresses of the first tests are made up."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabsense.operators import requests as rq
from tabsense.operators.ranges import find_range
from tabsense.plans import requests
from tabsense.sources.tables import read_table
from tests.helpers import data_dir, norm_rows


def test_overlapping_ranges(spark):
    rng = random.Random(5)
    ranges = []
    for n in range(120):
        low = rng.choice([rng.randrange(-40, 60), rng.randrange(10 ** 12), -5, 0])
        ranges.append((rng.choice("ab"), low, low + rng.choice([0, 1, 7, 30, 64, 10 ** 11, -3]), rng.randrange(9), n))
    ranges += [(None, 0, 9, 0, 200), ("a", None, 9, 0, 201)]
    rows = [(n, rng.choice(["a", "b", "c", None]), rng.choice([None, rng.randrange(-50, 70), rng.randrange(10 ** 12), rng.choice(ranges[:120])[1]]))
            for n in range(400)]
    rows += rows[:3]
    found = find_range(spark.createDataFrame(rows, "id int, area string, x long"),
                       spark.createDataFrame(ranges, "area string, low long, high long, rank int, name int"), "x", ["area"], ["rank", "name"])
    assert found.columns == ["id", "area", "x", "low", "high", "rank", "name"]
    want = []
    for row in rows:
        fit = [r for r in ranges[:120] if r[0] == row[1] and row[2] is not None and r[1] <= row[2] <= r[2]]
        want.append((*row, *(min(fit, key=lambda r: r[3:])[1:] if fit else (None,) * 4)))
    assert sum(r[3] is not None for r in want) > 50
    assert norm_rows(found.collect()) == norm_rows(want)


def test_ranges_are_not_sent_to_every_task(spark):
    ranges = spark.range(2000).select((F.col("id") * 5).alias("low"), (F.col("id") * 5 + 3).alias("high"), F.col("id").alias("name"))
    found = find_range(spark.range(9000).withColumnRenamed("id", "x"), ranges, "x", [], ["name"])
    assert found.where("name IS NOT NULL").count() == 7200
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_boroughs_from_a_table_of_zip_ranges(spark):
    df = read_table(spark, data_dir("odd"), "service_requests")
    ranges = spark.createDataFrame([(n, name, lo, hi) for n, (name, lo, hi) in enumerate(rq.BOROUGH_ZIP_RANGES)], "n int, found string, low long, high long")
    looked_up = find_range(df.withColumn("zip", rq.zip5(F.col("incident_zip"))), ranges, "zip", [], ["n"])
    got = looked_up.select("unique_key", "incident_zip", F.coalesce("borough", "found"))
    want = rq.borough_imputation(df).select("unique_key", "incident_zip", "borough")
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_zip_codes_from_house_numbers(spark):
    folder = data_dir("odd")
    rows, ranges = [], {}
    table = pq.read_table(f"{folder}/service_requests.parquet", columns=["unique_key", "incident_address", "borough", "incident_zip"])
    for key, address, borough, code in zip(*(c.to_pylist() for c in table.columns)):
        parts = re.match(r"([0-9]{1,9}) (.*)\Z", address or "", re.S)
        number, street = (int(parts[1]), parts[2].strip(" ").lower()) if parts else (None, None)
        zip5 = int(code[:5]) if code and re.match("[0-9]{5}", code) else None
        rows.append((key, address, borough, number, street, zip5))
        if borough and street and zip5 is not None:
            low, high = ranges.get((borough, street, zip5), (number, number))
            ranges[borough, street, zip5] = min(low, number), max(high, number)
    want = []
    for key, address, borough, number, street, zip5 in rows:
        if zip5 is None:
            fit = [(high - low, code, low, high) for (b, s, code), (low, high) in ranges.items()
                   if b == borough and s == street and low <= number <= high] if number is not None else []
            _, code, low, high = min(fit, default=(None,) * 4)
            want.append((key, address, borough, code and f"{code:05d}", low, high))
    assert norm_rows(requests.zip_from_address_ranges(spark, folder).collect()) == norm_rows(want)
