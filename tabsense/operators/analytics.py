"""Questions over the cleaned request log, each one grouped query for all areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions.valuetypes import parse_twelve_hour
from .requests import BOROUGHS, impute_borough

# Residents per borough used for per-capita rates.
BOROUGH_POPULATION = [
    ("QUEENS", 2278906),
    ("BRONX", 1432132),
    ("BROOKLYN", 2582830),
    ("MANHATTAN", 1628701),
    ("STATEN ISLAND", 476179),
]


def in_areas(df: DataFrame, areas: list[str] | None = BOROUGHS, col: str = "borough") -> DataFrame:
    return df if areas is None else df.where(F.col(col).isin(*areas))


def filter_requests(df: DataFrame, area: str | None = "BROOKLYN", year: int | None = 2010,
                    exclude_status: str | None = "Closed") -> DataFrame:
    """Requests of one area and one year whose status differs from ``exclude_status``.

    The year test is a range of times, so a cleaned log in Parquet is read only
    where its statistics allow such times. Each test can be switched off with ``None``.
    """
    out = df
    if area is not None:
        out = out.where(F.col("borough") == area)
    if year is not None:
        lo = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        hi = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        out = out.where((F.col("created_date") >= lo) & (F.col("created_date") < hi))
    if exclude_status is not None:
        out = out.where(F.col("status") != exclude_status)
    return out.select("unique_key", "borough", "created_date", "complaint_type", "status")


def resolution_days(df: DataFrame, nonnegative: bool = True) -> DataFrame:
    """Year opened and calendar days to close, for requests with both dates."""
    out = (df.where(F.col("created_date").isNotNull() & F.col("closed_date").isNotNull())
           .select("unique_key", "borough", F.year("created_date").alias("year"),
                   F.datediff(F.to_date("closed_date"), F.to_date("created_date")).alias("days")))
    return out.where(F.col("days") >= 0) if nonnegative else out


def _days(df: DataFrame) -> DataFrame:
    """Year opened and days to close for every row; days is NULL unless both dates are present.

    Aggregates use conditional expressions over this instead of a row filter:
    a filter on parsed dates would evaluate the parse once more per row.
    """
    return df.select("unique_key", "borough", F.year("created_date").alias("year"),
                     F.datediff(F.to_date("closed_date"), F.to_date("created_date")).alias("days"))


def volume_by_area_year(df: DataFrame, areas: list[str] | None = BOROUGHS) -> DataFrame:
    return (in_areas(df, areas).groupBy("borough", F.year("created_date").alias("year"))
            .agg(F.count("*").alias("n_requests"))
            .orderBy(F.col("year").desc_nulls_last(), F.col("n_requests").desc(), F.col("borough").asc()))


def volume_by_year(df: DataFrame) -> DataFrame:
    return (df.groupBy(F.year("created_date").alias("year")).agg(F.count("*").alias("n_requests"))
            .orderBy(F.col("year").desc_nulls_last()))


def avg_resolution_by_area_year(df: DataFrame, areas: list[str] | None = BOROUGHS) -> DataFrame:
    ok = F.col("days") >= 0
    return (in_areas(_days(df), areas).groupBy("borough", "year")
            .agg(F.avg(F.when(ok, F.col("days"))).alias("avg_days"), F.count_if(ok).alias("n_closed"))
            .where(F.col("n_closed") > 0))


def avg_resolution_by_area(df: DataFrame, areas: list[str] | None = BOROUGHS) -> DataFrame:
    return (in_areas(_days(df), areas).groupBy("borough")
            .agg(F.avg("days").alias("avg_days"), F.count("days").alias("n_closed"),
                 F.count_if(F.col("days") < 0).alias("n_negative"))
            .where(F.col("n_closed") > 0))


def status_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("status").agg(F.count("status").alias("n"))


def open_status_counts(df: DataFrame, closed: str = "Closed") -> DataFrame:
    return (df.where(F.col("status").isNotNull() & (F.col("status") != closed))
            .groupBy("status").agg(F.count("*").alias("n"))
            .orderBy(F.col("n").desc(), F.col("status").asc()))


def _ranked(counts: DataFrame, group: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col("n").desc(), F.col("complaint_type").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_complaints_by_area(df: DataFrame, k: int = 3, areas: list[str] | None = BOROUGHS) -> DataFrame:
    counts = in_areas(df, areas).groupBy("borough", "complaint_type").agg(F.count("*").alias("n"))
    return _ranked(counts, ["borough"], k).select("borough", F.col("rank").cast("int"), "complaint_type", "n")


def top_complaint_by_area_year(df: DataFrame, areas: list[str] | None = BOROUGHS) -> DataFrame:
    counts = (in_areas(df, areas)
              .groupBy("borough", F.year("created_date").alias("year"), "complaint_type")
              .agg(F.count("*").alias("n")))
    return (_ranked(counts, ["borough", "year"], 1)
            .select("borough", "year", "complaint_type", "n")
            .orderBy(F.col("borough").asc(), F.col("year").desc_nulls_last()))


def top_complaints(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common types: a global top-k (partial per task, then final), then ranked."""
    top = (df.groupBy("complaint_type").agg(F.count("*").alias("n"))
           .orderBy(F.col("n").desc(), F.col("complaint_type").asc_nulls_last()).limit(k))
    w = Window.orderBy(F.col("n").desc(), F.col("complaint_type").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "complaint_type", "n")


def requests_per_capita(spark: SparkSession, df: DataFrame, year: int = 2010,
                        population: list[tuple[str, int]] | None = None) -> DataFrame:
    """Requests opened in ``year`` per borough and per resident; every listed borough appears."""
    pop = spark.createDataFrame(population or BOROUGH_POPULATION, "borough string, population bigint")
    counts = (filter_requests(df, area=None, year=year, exclude_status=None)
              .groupBy("borough").agg(F.count("*").alias("n_requests")))
    return (pop.join(counts, "borough", "left")
            .select("borough", "population", F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"))
            .withColumn("per_person", F.col("n_requests") / F.col("population")))


def backlog_by_month(df: DataFrame) -> DataFrame:
    """Per borough and calendar month: requests opened, closed, and open at its end.

    Takes the raw log. Rows equal in key and filled borough are one request,
    opened at its earliest and closed at its latest time. Requests without an
    opening time are left out, and so are closed ones without a closing time.
    Months run from the first to the last in which any request opened.
    """
    created, closed = (parse_twelve_hour(F.col(c)) for c in ("created_date", "closed_date"))
    rows = df.select("unique_key", impute_borough(F.col("borough"), F.col("incident_zip")).alias("borough"),
                     created.alias("opened"), closed.alias("closed"), (F.lower("status") == "closed").alias("is_closed"))
    requests = (rows.groupBy("unique_key", "borough")
                .agg(F.min("opened").alias("opened"), F.max("closed").alias("closed"), F.bool_or("is_closed").alias("is_closed"))
                .where(F.col("opened").isNotNull() & (F.col("closed").isNotNull() | ~F.coalesce("is_closed", F.lit(False)))))

    def month(time: str) -> Column:
        return F.trunc(F.to_date(time), "month")

    # Being open starts in the month of opening and ends in that of closing; who closed before opening is never open.
    one, ever_open = F.lit(1), F.col("closed").isNull() | (F.col("closed") >= F.col("opened"))
    events = F.array(
        F.struct(month("opened").alias("month"), one.alias("opened"), F.lit(0).alias("closed"), ever_open.cast("int").alias("more")),
        F.struct(month("closed").alias("month"), F.lit(0).alias("opened"), one.alias("closed"), (-ever_open.cast("int")).alias("more")))
    changes = (requests.select("borough", F.inline(events)).where("month IS NOT NULL").groupBy("borough", "month")
               .agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "more")]))
    span = changes.where("opened > 0").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    grid = changes.select("borough").distinct().join(F.broadcast(span)).select("borough", every)
    filled = grid.select("borough", "month", *[F.lit(0).cast("bigint").alias(c) for c in ("opened", "closed", "more")],
                         F.lit(True).alias("listed"))
    so_far = Window.partitionBy("borough").orderBy("month")
    return (filled.unionByName(changes.withColumn("listed", F.lit(False))).groupBy("borough", "month")
            .agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "more")], F.bool_or("listed").alias("listed"))
            .withColumn("n_open_at_end", F.sum("more").over(so_far)).where("listed")
            .select("borough", "month", F.col("opened").alias("n_opened"), F.col("closed").alias("n_closed"), "n_open_at_end"))


def resolution_days_percentiles(df: DataFrame, areas: list[str] | None = BOROUGHS) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of days to close per borough.

    Rows are first counted per (borough, days), a table bounded by the number
    of distinct day values, so the ranking window never holds raw rows.
    """
    kept = F.when(F.col("days") >= 0, F.col("days"))
    hist = in_areas(_days(df), areas).groupBy("borough", kept.alias("d")).agg(F.count("*").alias("c"))
    c = F.when(F.col("d").isNotNull(), F.col("c")).otherwise(0)
    w = Window.partitionBy("borough").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (hist.withColumn("cum", F.sum(c).over(w))
           .withColumn("total", F.sum(c).over(Window.partitionBy("borough")))
           .withColumn("days", F.col("d")))
    return cum.groupBy("borough").agg(
        F.max("total").alias("n"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("days"))).cast("int").alias("p50_days"),
        F.min(F.when(F.col("cum") * 10 >= F.col("total") * 9, F.col("days"))).cast("int").alias("p90_days"),
    ).where(F.col("n") > 0)


def approx_resolution_percentiles(df: DataFrame, areas: list[str] | None = BOROUGHS,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per borough and year from a mergeable quantile sketch."""
    kept = F.when(F.col("days") >= 0, F.col("days"))
    q = F.percentile_approx(kept, [0.5, 0.9], accuracy)
    return (in_areas(_days(df), areas).groupBy("borough", "year")
            .agg(F.count(kept).alias("n"), q.alias("q")).where(F.col("n") > 0)
            .select("borough", "year", "n", F.col("q")[0].cast("double").alias("p50_days"),
                    F.col("q")[1].cast("double").alias("p90_days")))
