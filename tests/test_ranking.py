from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.functions.ranking import rank_all, rank_within


def _skewed(spark):
    # One group holds almost every row; scores repeat so ties must fall back to the id.
    return spark.range(0, 20000).select(
        F.when(F.col("id") < 19000, F.lit(1)).otherwise(F.col("id") % 7).alias("g"),
        F.col("id").alias("item"), (F.col("id") * 7919 % 101).cast("double").alias("score"))


def _expected(df):
    w = Window.partitionBy("g").orderBy(F.col("score").desc(), F.col("item").asc())
    return sorted(map(tuple, df.withColumn("rank", F.row_number().over(w)).collect()))


def test_rank_all_matches_a_window_ranking(spark):
    df = _skewed(spark)
    ranked = rank_all(df, ["g"], [F.col("score").desc(), F.col("item").asc()])
    assert sorted(map(tuple, ranked.select("g", "item", "score", "rank").collect())) == _expected(df)


def test_rank_all_spreads_a_hot_group_over_tasks(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = _skewed(spark)
        tagged = (df.orderBy("g", F.col("score").desc(), F.col("item").asc())
                  .withColumn("t", F.spark_partition_id()))
        assert tagged.where("g = 1").select("t").distinct().count() > 1
        ranked = rank_all(df, ["g"], [F.col("score").desc(), F.col("item").asc()])
        assert sorted(map(tuple, ranked.select("g", "item", "score", "rank").collect())) == _expected(df)
    finally:
        spark.conf.set(key, previous)


def test_salted_top_k_matches_a_window_ranking(spark):
    df = _skewed(spark)
    top = rank_within(df, ["g"], [F.col("score").desc(), F.col("item").asc()], k=10, salt_col="item")
    assert sorted(map(tuple, top.select("g", "item", "score", "rank").collect())) == \
        [r for r in _expected(df) if r[3] <= 10]
