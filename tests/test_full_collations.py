"""Test search with locale-aware collations against manually verified cases."""

import random

import pytest
from pyspark.sql import functions as F

from catalogsift import search_detailed, search_flat
from catalogsift.functions.locales import build_folding_tables, spark_collation
from catalogsift.plans.watchlist import search_locale_collations
from tests.snapshots import PROCEDURE

# Each case is (collation, name, matching keywords, non-matching keywords).
COLLATION_CASES = [
    ("Latin1_General_CS_AI", "Dépôt", ["Depot", "Dèp_t", "D%ot"], ["depot", "DEPOT"]),
    ("Latin1_General_CI_AS", "Dépôt", ["DÉPÔT", "d_p_t"], ["depot", "de"]),
    ("Latin1_General_CS_AS", "Dépôt", ["Dép"], ["dép", "Dep"]),
    ("Latin1_General_100_CI_AI", "Straße_Œuvre", ["strasse", "OEUVRE"], ["strase"]),
    ("Latin1_General_BIN2", "De\u0301p", ["De"], ["Dé", "de"]),
    ("French_CS_AS", "De\u0301p", ["Dé"], ["De"]),
    ("Finnish_Swedish_CI_AI", "Malmö_idé", ["MALMÖ", "ide"], ["malmo"]),
    ("Modern_Spanish_CI_AI", "AÑO_fiscál", ["año", "fiscal"], ["ano"]),
    ("Turkish_CI_AS", "ILIK_İŞ", ["ılık", "iş"], ["ilik", "ış"]),
    ("Czech_CI_AS", "Chata", ["chat", "_ata"], ["hata", "c", "__ata"]),
    ("Danish_Norwegian_CI_AS", "Aarhus", ["århus"], ["arhus"]),
]


@pytest.mark.parametrize(
    ("name", "collation"),
    [
        ("SQL_Latin1_General_CP1_CI_AS", "UNICODE_CI_AS"),
        ("Turkish_100_CS_AI_SC", "tr_CS_AI"),
        ("French_BIN", "UTF8_BINARY"),
        (None, "UNICODE_CI_AS"),
    ],
)
def test_maps_sql_server_collations_to_spark(name, collation):
    assert spark_collation(name) == collation


def test_name_matching_respects_collation(spark, snapshot_of):
    snapshot = snapshot_of(
        catalog_databases=[(collation, collation) for collation, *_ in COLLATION_CASES],
        broker_services=[(collation, name) for collation, name, *_ in COLLATION_CASES],
        watch_keywords=list(
            {
                (word,)
                for *_, matched, unmatched in COLLATION_CASES
                for word in matched + unmatched
            }
        ),
    )
    hits = {
        (row.db, row.keyword)
        for row in search_locale_collations(spark, snapshot).collect()
    }
    for collation, _, matched, unmatched in COLLATION_CASES:
        assert [
            word for word in matched + unmatched if (collation, word) in hits
        ] == matched


def test_locale_aware_lowercasing_of_source_text_is_opt_in(catalog_of):
    databases = [("tr", "Turkish_CS_AS"), ("fr", "French_CS_AI")]
    catalog = catalog_of(
        catalog_databases=databases,
        catalog_schemas=[(db, 1, "dbo") for db, _ in databases],
        catalog_objects=[(db, 1, 1, 0, "routine", *PROCEDURE) for db, _ in databases],
        catalog_definitions=[
            ("tr", 1, 1, "IÉ"),
            ("fr", 1, 1, "IÉ"),
            ("fr", 1, 2, None),
        ],
    )

    def collect_flags(search, **options):
        hits_df = search(
            catalog, ["ıé", "ié", "ie"], "tr, fr", scope="body", match="any", **options
        )
        return {row.db: (row["ıé"], row["ié"], row["ie"]) for row in hits_df.collect()}

    assert collect_flags(search_flat) == {"tr": (None, 1, None), "fr": (None, 1, None)}
    for search in (search_flat, search_detailed):
        assert collect_flags(search, full_collations=True) == {
            "tr": (1, None, None),
            "fr": (None, 1, 1),
        }


@pytest.mark.parametrize("collation", ["UNICODE_CS_AI", "sv_CI_AI", "tr_CI_AS"])
def test_folding_matches_spark_collation_equality(spark, collation):
    rng = random.Random(0)
    words = {"".join(rng.choices("aAäÄåéeEıiIİöøoяЯ", k=3)) for _ in range(3000)}
    words_df = spark.createDataFrame(zip(words), "word string")
    grouped = words_df.groupBy(F.collate("word", collation))
    equivalence_classes = [
        members for _, members in grouped.agg(F.collect_list("word")).collect()
    ]
    (folding_table,) = build_folding_tables(spark, [collation])
    assert all(
        len(set(map(folding_table.fold, members))) == 1
        for members in equivalence_classes
    )
    assert (
        len(set(map(folding_table.fold, words)))
        == len(equivalence_classes)
        < len(words)
    )
