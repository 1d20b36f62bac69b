"""How far one column of a file determines another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.joins import join_dimension
from ..session import stored
from ..sources.lake import data_lines, lake_headers, split_fields

PAIRS_PER_TASK = 1_000_000  # a task counts about so many pairs of cells in memory
FINISHED_PAIRS_PER_TASK = 125_000  # the same for a task that also finishes its counts, and so holds them several times
LINES_TOGETHER = 10_000  # lines of a long file that stay in one task, where equal pairs are counted before they are sent
FILE_PAIR = ["file_name", "determinant", "dependent"]


def _pairs(cells: Column, counted: Callable[[Column], Column]) -> Column:
    """Each two of a line's cells once, if the first one's column is ``counted``."""
    return F.flatten(F.transform(cells, lambda a, i: F.transform(
        F.slice(cells, i + 2, F.when(counted(a["at"]), F.size(cells)).otherwise(0)), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def _kept(lines: DataFrame, n_pairs: float, whole: bool) -> DataFrame:
    """Per file and ordered pair of its columns: lines with both cells filled, determinant values, and lines with their commonest partner.

    ``whole`` files go to a task for each of their ``parts``, which counts some of the
    columns over all lines, so that no count is sent before it is final. The
    lines of other files are dealt out, and counts are grouped by file, columns and values.
    """
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)) if whole else F.floor(F.col("line_no") / LINES_TOGETHER)
    n_tasks = int(n_pairs / (FINISHED_PAIRS_PER_TASK if whole else PAIRS_PER_TASK)) + 1
    dealt = lines.withColumn("part", part).repartition(n_tasks, "file_name", "part")
    cell = F.transform(split_fields(F.col("line")), lambda v, i: F.when((v != "") & (i < F.col("n_columns")), F.struct(
        i.alias("at"), F.xxhash64(v).alias("value"), F.hash(v).alias("more"))))
    filled = dealt.select("file_name", "part", "parts", F.array_compact(cell).alias("cells"))
    key, counted = (["file_name", "part"], lambda at: at % F.col("parts") == F.col("part")) if whole else (["file_name"], lambda at: F.lit(True))
    both = ["a.at", "b.at", "a.value", "b.value", "a.more", "b.more"]
    together = (filled.select(*key, F.explode(_pairs(F.col("cells"), counted)).alias("pair"))
                .groupBy(*key, *[F.col(f"pair.{c}").alias(c.replace(".", "_")) for c in both]).agg(F.count("*").alias("n")))
    directions = F.array(*[F.struct(F.col(f"{x}_at").alias("x"), F.col(f"{y}_at").alias("y"), F.col(f"{x}_value").alias("value"), F.col(f"{x}_more").alias("more"))
                           for x, y in ("ab", "ba")])
    return (together.select(*key, "n", F.inline(directions)).groupBy(*key, "x", "y", "value", "more")
            .agg(F.max("n").alias("most"), F.sum("n").alias("n"))
            .groupBy(*key, "x", "y").agg(F.sum("n").alias("n_lines"), F.count("*").alias("n_values"), F.sum("most").alias("n_kept"))
            .select("file_name", "x", "y", "n_lines", "n_values", "n_kept"))


def column_dependencies(lines: DataFrame) -> DataFrame:
    """One row per file and ordered pair of its columns: lines with both cells filled, and how many keep the determinant's commonest partner.

    The values of two columns are counted together once and serve both
    directions. Counting makes far more rows than there are lines, so lines are
    sent to where their pairs are counted; only files too long for that send
    counts. Values go by two hashes (96 bits) instead of their text.
    """
    data = data_lines(lines).where(F.col("n_fields") > 0)
    sizes = data.groupBy("file_name").agg(F.sum(F.col("n_fields").cast("double") * F.col("n_fields") / 2).alias("n_pairs"))
    parts = F.greatest(F.ceil(F.col("n_pairs") / FINISHED_PAIRS_PER_TASK), F.lit(1))
    files = stored(lake_headers(lines).select("file_name", "column_names").join(sizes, "file_name", "left")
                   .select("file_name", "column_names", F.size("column_names").alias("n_columns"), "n_pairs", parts.alias("parts")), "file-sizes")
    whole = (F.col("parts") == 1) | (F.col("parts") < F.col("n_columns"))
    placed = join_dimension(data.select("file_name", "line_no", "line"), files.select("file_name", "n_columns", "parts"), ["file_name"], spread=["line_no"])
    n_whole, n_long = files.agg(F.sum(F.when(whole, F.col("n_pairs"))), F.sum(F.when(~whole, F.col("n_pairs")))).first()
    kept = _kept(placed.where(whole), n_whole or 0, whole=True)
    if n_long:
        kept = kept.unionByName(_kept(placed.where(~whole), n_long, whole=False))
    names = files.select("file_name", "column_names", F.posexplode("column_names").alias("x", "determinant"))
    pairs = names.select("file_name", "x", "determinant", F.posexplode("column_names").alias("y", "dependent")).where("x <> y")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_values", "n_kept")]
    return (pairs.join(kept, ["file_name", "x", "y"], "left").select(*FILE_PAIR, *counts)
            .select("*", F.try_divide("n_kept", "n_lines").alias("strength"), ((F.col("n_lines") > 0) & (F.col("n_kept") == F.col("n_lines"))).alias("holds")))
