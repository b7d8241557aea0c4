"""Tests for the Bloom filter and Bloom-filtered joins."""

from catalogsift.llm.bloom import BloomFilter, bloom_join


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, absent_df = BloomFilter(spark.range(20_000), "id").split(
        spark.range(220_000)
    )
    assert absent_df.filter("id < 20000").isEmpty()
    assert 0 < candidates_df.count() - 20_000 < 600
    assert candidates_df.count() + absent_df.count() == 220_000


def test_bloom_join_matches_regular_join(spark):
    left_df = spark.range(9_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(0, 9_000, 7).selectExpr("id AS key", "-id AS value")
    for how in ("inner", "left"):
        actual_df = bloom_join(left_df, lookup_df, "key", "id", how)
        expected_df = left_df.join(lookup_df, "key", how)
        assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()
