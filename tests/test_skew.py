"""Tests for ranking across partitions, checked against a naive count of preceding rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from catalogsift.operators import skew
from catalogsift.operators.skew import rank_rows


@pytest.mark.parametrize("count", [0, 600])
def test_ranking_handles_ties_nulls_and_skewed_keys(spark, count):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc"), rng.choice([None, *range(1, 40)])) for _ in range(count)
    ]

    def get_expected_rank(team, score):
        return 1 + sum(
            other_team == team and (other_score or 0) < (score or 0)
            for other_team, other_score in rows
        )

    scores_df = session.createDataFrame(rows, "team string, score int")
    ranked_rows = rank_rows(scores_df, ["team"], ["score"], "rank").collect()
    assert len(ranked_rows) == count
    assert set(map(tuple, ranked_rows)) == {
        (*row, get_expected_rank(*row)) for row in rows
    }


def test_ranking_shuffles_rows_once_without_sort_keys(spark, monkeypatch, capsys):
    original_checkpoint = skew.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(skew, "checkpoint", explain_and_checkpoint)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    name_col = F.lit(["b", "A", None, "a", ""])[(F.col("id") % 5).cast("int")]
    input_df = session.range(5000).select(
        (F.col("id") % 2).alias("team"), name_col.alias("name")
    )
    ranked_df = rank_rows(input_df, ["team"], [F.lower("name")], "rank")
    (exchange_input,) = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert re.findall(r"(\w+)#", exchange_input) == ["team", "name"]
    ranked_df.explain("formatted")
    assert ") Exchange" not in capsys.readouterr().out

    expected_ranks = {None: 1, "": 501, "A": 1001, "a": 1001, "b": 2001}
    counts = ranked_df.groupBy(*ranked_df.columns).count().collect()
    assert set(counts) == {
        (team, *name_rank, 500)
        for team in (0, 1)
        for name_rank in expected_ranks.items()
    }
