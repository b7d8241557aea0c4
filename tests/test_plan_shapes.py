"""Test the physical plan properties that determine job performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalogsift import Catalog, search_detailed, search_flat
from catalogsift.functions.collation import EXACT
from catalogsift.operators import saved_searches, words
from catalogsift.operators.databases import DatabaseScope, database_scope
from catalogsift.operators.entities import (
    column_directory,
    join_parents,
    object_directory,
)
from catalogsift.operators.hits import (
    ALL_SETS,
    BODY,
    DETAILED_ENTITY,
    detailed_hits,
    object_hits,
    to_detailed_hits,
    text_hits,
)
from catalogsift.operators.matching import keyword_list, keyword_table, match_name
from catalogsift.operators.mentions import (
    find_column_references,
    find_object_references,
)
from catalogsift.operators.occurrences import top_users
from catalogsift.operators.quality import CHECKED_TABLES, find_invalid_rows
from catalogsift.operators.report import keyword_matrix
from catalogsift.operators.saved_searches import run_searches
from catalogsift.operators.texts import Passages, distinct_fragments
from catalogsift.sources.exports import PER_DATABASE_TABLES
from catalogsift.sources.snapshot import read_stream
from catalogsift.sources.workspace import stash
from catalogsift.streaming.changes import change_alerts


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_shuffled_columns(plan):
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


@pytest.mark.parametrize("count", [1, 8, 40])
def test_text_is_read_once_and_never_shuffled(shop, plan_of, count):
    keywords = keyword_list(f"word{i}" for i in range(count))
    hits_df = detailed_hits(shop, database_scope(shop.databases), keywords)
    plan = plan_of(keyword_matrix(hits_df, DETAILED_ENTITY, keywords.words))
    assert len(re.findall(r"ReadSchema: .*text:string", plan)) == 1
    assert "object_id" in get_shuffled_columns(plan)
    assert not get_shuffled_columns(plan) & {"text", "value", "folded"}
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_short_keyword_list_avoids_python_udfs_and_lowercases_once(shop, plan_of):
    keywords = keyword_list(["dead", "lock", "key_word", "de%lock"])
    plan = plan_of(
        text_hits(shop.definitions, database_scope(shop.databases), keywords)
    )
    assert "Python" not in plan
    assert plan.count("lower(text#") == 1


def test_database_filter_is_pushed_down_to_every_scan(shop, plan_of):
    databases = database_scope(shop.databases, listed="SHOP")
    plan = plan_of(detailed_hits(shop, databases, keyword_list(["dead"]), [BODY]))
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert pushed_filters and all(
        "EqualTo(db,shop)" in filters for filters in pushed_filters
    )


def test_database_filter_prunes_snapshot_partitions(spark, shop, plan_of, tmp_path):
    shop.definitions.write.partitionBy("db").parquet(
        str(tmp_path / "catalog_definitions.parquet")
    )
    partitioned_df = Catalog.from_folder(spark, str(tmp_path)).definitions
    databases = database_scope(shop.databases, listed="audit")
    hits_df = text_hits(partitioned_df, databases, keyword_list(["lock"]))
    assert re.search(r"PartitionFilters: .*= audit", plan_of(hits_df))
    assert [tuple(row) for row in hits_df.collect()] == [("audit", 10, "lock")]


@pytest.mark.parametrize("max_inline", [0, 2_000])
def test_partitions_are_pruned_regardless_of_inline_limit(
    spark, shop, tmp_path, monkeypatch, max_inline
):
    for table in PER_DATABASE_TABLES:
        shop.table(table).write.partitionBy("db").parquet(f"{tmp_path}/{table}.parquet")
        # Add a deliberately corrupt partition that sorts between the listed databases.
        (tmp_path / f"{table}.parquet" / "db=other").mkdir()
        (tmp_path / f"{table}.parquet" / "db=other" / "part.parquet").write_text(
            "unreadable"
        )
    partitioned_catalog = Catalog.from_folder(spark, str(tmp_path)).replacing(
        catalog_databases=shop.databases
    )
    expected = search_detailed(shop, ["lock"], "audit, shop", scope="both").collect()
    monkeypatch.setattr(DatabaseScope, "MAX_INLINE", max_inline)
    actual = search_detailed(
        partitioned_catalog, ["lock"], "audit, shop", scope="both"
    ).collect()
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.fixture
def session(spark):
    """Return a session tuned so a few thousand rows exceed the broadcast and skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.fixture
def hot_catalog(session, snapshot_of):
    """Return a skewed catalog in which one hot key has a third of each table's rows.

    One object is the source of half of the references and the target of the other half.
    """
    ids = range(1, 3000)
    all_table_names = " ".join(f"dbo.t{n}" for n in ids)
    snapshot = snapshot_of(
        catalog_schemas=[("shop", 1, "dbo")],
        catalog_objects=[
            ("shop", n, 1, n if n % 3 else -1, f"t{n}", "U", None) for n in [0, *ids]
        ],
        catalog_columns=[("shop", n if n % 3 else 0, f"lock{n}") for n in ids],
        catalog_definitions=[("shop", 0, 1, all_table_names)]
        + [("shop", n, 1, "dbo.t0 lock3") for n in ids]
        + [("shop", 0, n, " ") for n in range(2, 1500)],
    )
    return Catalog.from_folder(session, snapshot)


def largest_task_share(df):
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_validation_avoids_skew_on_hot_owner_and_parent_keys(hot_catalog):
    invalid_df = find_invalid_rows(hot_catalog)
    for table in CHECKED_TABLES:
        assert largest_task_share(invalid_df.filter(F.col("table_name") == table)) < 0.1


def test_object_references_salt_hot_source_and_target_keys(hot_catalog, plan_of):
    references_df = find_object_references(hot_catalog)
    assert largest_task_share(references_df) < 0.1
    shuffle_keys = re.findall(
        r"Exchange\nInput .*mentions#.*\nArguments: (.*)", plan_of(references_df)
    )
    assert len(shuffle_keys) == 2 and all("salt" in key for key in shuffle_keys)


def test_column_references_avoid_skew_on_hot_table(hot_catalog):
    references_df = find_column_references(hot_catalog, ["lock"])
    assert references_df.count() == 2999
    assert largest_task_share(references_df) < 0.1


def test_common_substring_does_not_become_hot_join_key(session, plan_of):
    names_df = session.sql(
        f"SELECT 'a' || id AS name, {EXACT} AS rule FROM range(3000)"
    )
    keywords = keyword_table(
        session.createDataFrame([("a",), ("%",), ("b",)], "keyword string")
    )
    hits_df = match_name(names_df, keywords)
    assert not re.search("Exchange|Join", plan_of(hits_df))
    assert hits_df.count() == 6000


def test_deduplication_shuffles_only_duplicate_fragments(catalog_of):
    rows = [("shop", n, 1, f"text {n}") for n in range(3000)]
    fragments_df = distinct_fragments(
        catalog_of(catalog_definitions=rows + rows[:30] * 2).definitions
    )
    actual = fragments_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:-1] for row in actual) == rows
    # The table is a single file, so rows that were not shuffled remain in partition 0.
    assert sum(row.task == 0 for row in actual) > 2900


def test_relevance_scores_join_only_fragment_boundaries(catalog_of, monkeypatch):
    rows = [
        ("shop", 1, 1, "a " + "lock " * 500 + "lo"),
        ("shop", 1, 2, "ck and more lock"),
    ]
    boundary_dfs = []
    monkeypatch.setattr(
        words, "Passages", lambda df: boundary_dfs.append(df) or Passages(df)
    )
    scores_df = words.bm25_scores(
        catalog_of(catalog_definitions=rows * 2).definitions, ["lock"]
    )
    assert [row.words for row in scores_df.collect()] == [505]
    assert {row.text for df in boundary_dfs for row in df.collect()} == {
        "a lo",
        "ck lock",
    }


def test_alerts_keep_state_for_hits_only_and_shuffle_no_text(spark, awkward, tmp_path):
    databases = database_scope(Catalog.from_folder(spark, awkward).databases)
    changes_df = read_stream(spark, awkward, "object_changes")
    feed = change_alerts(
        changes_df, databases, keyword_list(["no such word"]), str(tmp_path)
    )
    query = feed.start(availableNow=True)
    query.awaitTermination()
    assert query.lastProgress.numInputRows > 0
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [0]
    assert not {"text", "value", "folded"} & set(feed.rows.columns)


def test_column_directory_uses_skew_join_for_hot_owner(session, plan_of):
    queries = {
        "catalog_schemas": "SELECT 'shop' db, 1L schema_id, 'dbo' name",
        "catalog_objects": (
            "SELECT 'shop' db, id object_id, 1L schema_id, 't' name, 'U' type FROM range(60000)"
        ),
        "catalog_columns": (
            "SELECT 'shop' db, if(id % 3 = 0, 0, id) object_id, md5(string(id)) name"
            " FROM range(60000)"
        ),
    }
    columns_df = column_directory(
        Catalog(lambda name: stash(session.sql(queries[name]), name))
    )
    assert columns_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(columns_df)


def test_object_directory_uses_skew_join_for_hot_parent(session, plan_of):
    queries = {
        "catalog_schemas": "SELECT 'shop' db, 1L schema_id, 'dbo' name",
        "catalog_objects": (
            "SELECT 'shop' db, id object_id, 1L schema_id, if(id % 3 = 0, 1L, 0L) parent_object_id,"
            " md5(string(id)) name, 'U' type, 'TABLE' type_desc FROM range(60000)"
        ),
    }
    objects_df = object_directory(
        Catalog(lambda name: stash(session.sql(queries[name]), name))
    )
    assert objects_df.toArrow()["parent_object_name"].null_count == 40_000
    assert "skew=true" in plan_of(objects_df)


def test_global_ranking_avoids_single_partition(shop, plan_of):
    assert "SinglePartition" not in plan_of(
        search_flat(shop, ["dead"], all_databases=True)
    )


def test_top_n_limit_is_applied_before_shuffle(shop, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        top_users(shop.definitions, ["a"], 10)
    )


def test_name_only_saved_searches_do_not_read_text(shop, catalog_of, plan_of):
    search_catalog = catalog_of(
        saved_searches=[(1, "detailed", ["dead"], None, None, None, None)]
    )
    results = run_searches(shop, search_catalog.table("saved_searches"), ["detailed"])
    assert "text:string" not in plan_of(results["detailed"])


def test_hits_are_not_shuffled_after_fan_out_by_search(shop, catalog_of, plan_of):
    searches = [
        (search_id, "detailed", ["dead"], None, None, None, None)
        for search_id in range(50)
    ]
    searches_df = catalog_of(saved_searches=searches).table("saved_searches")
    plan = plan_of(run_searches(shop, searches_df, ["detailed"])["detailed"])
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any(
        "search_id" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize("profile", ["flat", "detailed"])
def test_pooled_names_are_aggregated_without_shuffle(
    shop, catalog_of, plan_of, monkeypatch, profile
):
    monkeypatch.setattr(saved_searches, f"order_{profile}", lambda df, _: df)
    searches = [
        (search_id, profile, ["dead"], None, "both", None, "shop")
        for search_id in range(50)
    ]
    searches_df = catalog_of(saved_searches=searches).table("saved_searches")
    plan = plan_of(run_searches(shop, searches_df, [profile], pool_names=True)[profile])
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any(
        "search_id" in columns for columns in shuffle_inputs
    )
    assert "ExistingRDD" not in plan


def test_parent_lookup_excludes_objects_without_children(shop):
    parents = saved_searches._prune_to_parent_candidates(
        shop, database_scope(shop.databases, listed="shop")
    )
    objects = shop.objects.filter("db = 'shop'").collect()
    expected = {row.object_id for row in objects} & {
        row.parent_object_id for row in objects
    }
    assert expected and {row.object_id for row in parents.objects.collect()} == expected


def test_only_child_object_hits_are_joined_to_parents(catalog_of, monkeypatch):
    parent_by_id = {0: 0, 1: 0, 2: None, 3: 1, 4: 99, 5: 5, None: 1}
    catalog = catalog_of(
        catalog_databases=[("shop", "Latin1_General_CI_AS")],
        catalog_schemas=[("shop", 1, "dbo")],
        catalog_objects=[
            ("shop", object_id, 1, parent_id, f"lock{object_id}", "U ", "USER_TABLE")
            for object_id, parent_id in [*parent_by_id.items()] * 2
        ],
        catalog_columns=[
            ("shop", object_id, name)
            for object_id in parent_by_id
            for name in ("lock", None)
        ],
        catalog_definitions=[
            ("shop", object_id, 1, "lock") for object_id in parent_by_id
        ]
        * 2,
    )
    databases = database_scope(catalog.databases)
    hits_df = object_hits(catalog, databases, keyword_list(["lock"]), ALL_SETS)
    expected = Counter(to_detailed_hits(hits_df, catalog, True).collect())
    joined_ids = set()

    def spy_join_parents(df, parents):
        joined_ids.update(row.object_id for row in df.collect())
        return join_parents(df, parents)

    monkeypatch.setattr("catalogsift.operators.hits.join_parents", spy_join_parents)
    parents = saved_searches._prune_to_parent_candidates(catalog, databases)
    assert (
        Counter(to_detailed_hits(hits_df, catalog, True, parents).collect()) == expected
    )
    assert expected.total() == 18 and joined_ids == {3, 4, 5}


def test_saved_searches_scan_text_once(shop, catalog_of, capsys):
    search_catalog = catalog_of(
        saved_searches=[(1, "detailed", ["dead"], None, "both", None, None)]
    )
    results_df = run_searches(
        shop, search_catalog.table("saved_searches"), ["detailed"]
    )["detailed"]
    assert {row.parent_object_name for row in results_df.collect()} >= {
        None,
        "dbo.orders",
    }
    results_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*text#", final_plan)) == 1


def test_fanned_out_hits_are_sorted_once_across_enough_partitions(
    shop, catalog_of, plan_of, monkeypatch
):
    monkeypatch.setattr(saved_searches, "VALUES_PER_TASK", 1)
    search_catalog = catalog_of(
        saved_searches=[(1, "detailed", ["dead"], None, None, None, None)]
    )
    plan = plan_of(
        run_searches(shop, search_catalog.table("saved_searches"), ["detailed"])[
            "detailed"
        ]
    )
    assert "ObjectHashAggregate" not in plan
    assert len(re.findall(r"\) Sort\nInput .*search_id", plan)) == 1
    (num_partitions,) = re.findall(r"hashpartitioning\(home#\d+, (\d+)\)", plan)
    assert int(num_partitions) > shop.objects.filter("db = 'shop'").count()


def test_profile_looks_up_only_hits_for_its_own_searches(shop, catalog_of, monkeypatch):
    captured_hits = []
    original_shown_flat = saved_searches.shown_flat

    def spy_shown_flat(hits_df, catalog):
        captured_hits.extend(hits_df.collect())
        return original_shown_flat(hits_df, catalog)

    monkeypatch.setattr(saved_searches, "shown_flat", spy_shown_flat)
    searches = [
        (1, "flat", ["lock"], None, None, None, "audit"),
        (2, "detailed", ["dead", "lock"], None, "both", None, None),
    ]
    run_searches(shop, catalog_of(saved_searches=searches).table("saved_searches"))
    assert [(row.db, row.object_id, row.keyword) for row in captured_hits] == [
        ("audit", 10, "lock")
    ]
