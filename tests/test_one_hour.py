"""A run for one hour replaces that hour alone."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pagelens.plans import workloads


def test_an_hour_without_views_leaves_none_of_its_old_rows(spark, data_dir):
    base, tables = os.path.join(data_dir, "sf0.001"), f"hours_{dt.datetime.now():%H%M%S%f}"
    requests = spark.read.parquet(f"{base}/webrequest.parquet")
    first = requests.filter("is_pageview and pageview_info['project'] != ''").select(F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0)).alias("t")).distinct().orderBy("t").limit(2).collect()
    one, two = (r.t for r in first)
    counts = [workloads.traffic_hour_refresh(spark, base, hour, tables).count() for hour in (one, two, two)]
    assert min(counts) > 0 and counts[1] == counts[2]
    # The same requests without the second hour.
    other = tempfile.mkdtemp(prefix="hour-")
    requests.filter(F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0)) != F.lit(two)).write.parquet(f"{other}/webrequest.parquet")
    assert workloads.traffic_hour_refresh(spark, other, two, tables).count() == 0
    assert spark.table(f"{tables}_view_counts").count() == counts[0]
