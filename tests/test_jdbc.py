"""The JDBC key slices cover every row exactly once, whatever the bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clipstat.sources.jdbc import key_slices
from clipstat.sources.tables import read_videos
from tests.conftest import data_dir


@pytest.mark.parametrize(
    "lower, upper, slices",
    [(0, 10, 1), (2000000000000, 2000006000000, 7), (2000003000000, 2000003000100, 16), (5, 5, 4), (0, 3, 10)],
)
def test_slices_cover_each_row_once(spark, lower, upper, slices):
    # Some keys are set to NULL on purpose: they must land in a slice too.
    videos = read_videos(spark, data_dir("odd")).withColumn(
        "aid", F.when(F.col("aid") % 97 == 0, F.lit(None)).otherwise(F.col("aid"))
    )
    videos.createOrReplaceTempView("jdbc_slices_source")
    parts = [spark.sql(f"SELECT * FROM jdbc_slices_source WHERE {p}") for p in key_slices("aid", lower, upper, slices)]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionAll(part)
    assert union.count() == videos.count()
    assert union.exceptAll(videos).count() == 0 and videos.exceptAll(union).count() == 0
