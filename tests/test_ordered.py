"""Change logs are cut into even ranges however unevenly their sequence numbers lie."""

from __future__ import annotations

from pyspark.sql import functions as F

from activitylake.operators.ordered import in_seq_ranges


def test_ranges_hold_about_equally_many_records(spark):
    near = spark.range(10_000).select(F.col("id").alias("seq"))
    log = near.union(near.limit(500)).union(spark.createDataFrame([(10**17,)], "seq long"))
    ranges = in_seq_ranges(log).groupBy("_bucket").agg(F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    found = ranges.orderBy("_bucket").collect()
    assert sum(r.n for r in found) == 10_001
    assert max(r.n for r in found) < 2 * 10_001 / len(found) and len(found) > 4
    assert all(a.hi < b.lo for a, b in zip(found, found[1:]))
    assert in_seq_ranges(log.limit(0)).count() == 0
