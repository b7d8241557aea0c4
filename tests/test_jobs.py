"""Every job with an exact result matches its reference SQL query."""

from inspect import signature

import pytest

from catalogsift.operators import databases, matching, occurrences, texts
from catalogsift.plans import all_jobs
from tests.comparing import assert_same_result, run_sql, get_jobs_with_reference_sql

JOBS_WITH_SQL = get_jobs_with_reference_sql()
JOBS_WITHOUT_SQL = sorted(set(all_jobs()) - set(JOBS_WITH_SQL))
DEFAULT_KEYWORDS_BY_JOB = {
    name: parameters["keywords"].default
    for name, job in all_jobs().items()
    if "keywords" in (parameters := signature(job).parameters)
}
EDGE_CASE_KEYWORDS = [
    *"db type name keyword held flags score a.b ` ' \\ [ ( * $1 ${x} % _ é ЗАКАЗ 🔒".split(),
    *["a b", "a\nb", "\u0301", "x" * 128],
    *(f"word{i}" for i in range(15)),
]


def assert_job_matches_sql(spark, snapshot, name):
    """Assert that a job matches its reference SQL and return the row count."""
    job, query = JOBS_WITH_SQL[name]
    expected = run_sql(snapshot, query)
    assert_same_result(job(spark, snapshot), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_snapshot(spark, data_folder, together, name):
    together(
        lambda name: assert_job_matches_sql(spark, str(data_folder / "sf0.001"), name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_snapshot(spark, awkward, together, name):
    assert together(lambda name: assert_job_matches_sql(spark, awkward, name)) > 0


@pytest.mark.parametrize("name", all_jobs())
def test_empty_snapshot_returns_no_rows(spark, snapshot_of, together, name):
    empty_snapshot = snapshot_of()
    assert (
        together(lambda name: all_jobs()[name](spark, empty_snapshot).collect()) == []
    )


@pytest.mark.parametrize("name", DEFAULT_KEYWORDS_BY_JOB)
def test_edge_case_keywords_do_not_affect_default_keyword_hits(
    spark, awkward, together, name
):
    def check_job(name):
        default_keywords = DEFAULT_KEYWORDS_BY_JOB[name]
        result_df = all_jobs()[name](
            spark, awkward, keywords=[*default_keywords, *EDGE_CASE_KEYWORDS]
        )
        if dict(result_df.dtypes).get("keyword") == "string":
            expected = run_sql(awkward, JOBS_WITH_SQL[name][1])
            assert_same_result(
                result_df.filter(result_df.keyword.isin(*default_keywords)), expected
            )
        assert (
            len({column.lower() for column in result_df.columns})
            == result_df.toArrow().num_columns
        )

    together(check_job)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_estimates_and_models_handle_edge_case_snapshot(spark, awkward, together, name):
    rows = together(lambda name: all_jobs()[name](spark, awkward).collect())
    assert rows
    assert not any(value is None for row in rows for value in row)


@pytest.mark.parametrize(
    "name",
    [
        "change_line_diffs",
        "hit_lines",
        "object_references",
        "same_name_drift",
        "search_across_fragments",
        "search_code_comments_strings",
        "search_nearby_keywords",
        "search_relevance_scores",
        "search_whole_words",
        "table_access_matrix",
        "top_objects_by_occurrences",
        "word_index_build",
        "write_order_conflicts",
    ],
)
def test_matches_sql_with_small_text_chunks(
    spark, awkward, monkeypatch, together, name
):
    monkeypatch.setattr(texts, "BLOCK_FRAGMENTS", 2)
    monkeypatch.setattr(texts, "FRAGMENT_CHARS", 16)
    monkeypatch.setattr(occurrences, "STRETCH_CHARS", 50)
    together(lambda name: assert_job_matches_sql(spark, awkward, name))


@pytest.mark.parametrize(
    "name",
    [
        "hits_append_keyword",
        "hits_refresh_from_changes",
        "impact_closure",
        "keyword_pairs",
        "name_dictionary_search",
        "saved_searches_run_detailed",
        "search_detailed_bucketed",
        "search_detailed_everywhere",
        "stream_change_alerts",
        "stream_current_matches",
        "watchlist_definition_hits",
        "watchlist_keyword_totals",
        "watchlist_matrix",
    ],
)
def test_matches_sql_without_small_input_optimizations(
    spark, awkward, monkeypatch, together, name
):
    monkeypatch.setattr(databases.DatabaseScope, "MAX_INLINE", 1)
    monkeypatch.setattr(matching, "MAX_AUTOMATON_KEYWORDS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    together(lambda name: assert_job_matches_sql(session, awkward, name))
