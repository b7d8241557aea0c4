"""Small catalog snapshots for tests. All names and source texts are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catalogsift.sources.schemas import SCHEMAS

CASE_INSENSITIVE_COLLATION = "Latin1_General_CI_AS"
ACCENT_INSENSITIVE_COLLATION = "French_CI_AI"
BINARY_COLLATION = "Latin1_General_BIN2"

PROCEDURE = "P ", "SQL_STORED_PROCEDURE"

# Small enough to verify every search result by hand.
SHOP = {
    "catalog_databases": [
        ("shop", CASE_INSENSITIVE_COLLATION),
        ("audit", CASE_INSENSITIVE_COLLATION),
        ("strict", BINARY_COLLATION),
        ("master", CASE_INSENSITIVE_COLLATION),
        ("SSISDB", CASE_INSENSITIVE_COLLATION),
        ("offline", None),
    ],
    "catalog_schemas": [
        ("shop", 2, "ops"),
        *(
            (db, 1, "dbo")
            for db in ("shop", "audit", "strict", "master", "SSISDB", "offline")
        ),
    ],
    "catalog_objects": [
        ("shop", 1, 1, 0, "orders", "U ", "USER_TABLE"),
        ("shop", 2, 2, 0, "deadlock_report", *PROCEDURE),
        ("shop", 3, 1, 0, "dead_letters", "V ", "VIEW"),
        ("shop", 4, 1, 0, "split_word", "FN", "SQL_SCALAR_FUNCTION"),
        ("shop", 5, 1, 0, "two_parts", "IF", "SQL_INLINE_TABLE_VALUED_FUNCTION"),
        ("shop", 6, 1, 1, "DF_deadlock", "D ", "DEFAULT_CONSTRAINT"),
        ("shop", 7, 1, 1, "CK_deadlock", "C ", "CHECK_CONSTRAINT"),
        ("shop", 8, 1, 0, "sysdeadlock", "S ", "SYSTEM_TABLE"),
        ("shop", 9, 1, 0, "hidden", *PROCEDURE),
        ("shop", 10, 1, 0, "sync", *PROCEDURE),
        ("shop", 11, 1, 0, "wait", *PROCEDURE),
        ("audit", 10, 1, 0, "sync", *PROCEDURE),
        ("strict", 1, 1, 0, "DeadLock", *PROCEDURE),
        ("master", 1, 1, 0, "deadlock_m", *PROCEDURE),
        ("SSISDB", 1, 1, 0, "deadlock_s", *PROCEDURE),
        ("offline", 1, 1, 0, "deadlock_o", *PROCEDURE),
    ],
    "catalog_definitions": [
        ("shop", 2, 1, "select 'DEADLOCK'"),
        ("shop", 3, 1, "select lock_id from orders"),
        ("shop", 4, 1, "-- de"),
        ("shop", 4, 2, "ad lock"),
        ("shop", 5, 1, "dead end"),
        ("shop", 5, 2, "lock"),
        ("shop", 5, 3, "dead again"),
        ("shop", 6, 1, "('deadlock')"),
        ("shop", 7, 1, "(id > 0)"),
        ("shop", 9, 1, None),
        ("shop", 10, 1, "dead"),
        ("shop", 11, 1, "lock"),
        ("audit", 10, 1, "lock"),
        ("strict", 1, 1, "DEADLOCK"),
        ("master", 1, 1, "deadlock"),
        ("SSISDB", 1, 1, "deadlock"),
        ("offline", 1, 1, "deadlock"),
    ],
    "catalog_columns": [
        ("shop", 1, "deadlock_count"),
        ("shop", 1, "lock_id"),
        ("shop", 8, "deadlock_flag"),
    ],
    "broker_message_types": [("shop", "deadlock_msg")],
    "broker_contracts": [("shop", "deadlock_svc")],
    "broker_services": [("shop", "deadlock_svc")],
    "watch_keywords": [("dead",), ("lock",), ("nowhere",)],
}

_DATABASES = {
    "ledger_core": CASE_INSENSITIVE_COLLATION,
    "Orders_EU": BINARY_COLLATION,
    "ORDERS_EU": CASE_INSENSITIVE_COLLATION,
    "depot_fr": ACCENT_INSENSITIVE_COLLATION,
    "crm archive": CASE_INSENSITIVE_COLLATION,
    "a,b=c%2F/[é]*": ACCENT_INSENSITIVE_COLLATION,
    "007": BINARY_COLLATION,
    "": CASE_INSENSITIVE_COLLATION,
    "MASTER": CASE_INSENSITIVE_COLLATION,
    "SSISDB": CASE_INSENSITIVE_COLLATION,
    "cold": None,
}
_SCHEMAS = ["dbo", "Ops", "a.b"]
_NAMES = """
    write_log DeadLock deadlock dead_letter lock_id dedlock daedlock Dépôt Invoice заказ orders
    orders.lock_id x]y key-word t1 t2
""".split()
_TYPES = ["P ", "P ", "V ", "U ", "U ", "FN", "IF", "TF", "D ", "PK", "C ", "S ", "TR"]
_WORDS = [
    *"dead LOCK nolock RowLock lock2 log deadead cursor update timeout invoice Write_Log".split(),
    *"write_logs key_word key\nword de\u0301po\u0302t déad c:\\tmp a]b db 🔒 𐐀lock".split(
        " "
    ),
    *"-- /* */ /*/ ' '' [ ] .".split(),
    *_NAMES,
]
_SEPARATORS = [" ", " ", " ", "", "\n", "\r\n", "\n\n", "\t", "_", ", "]
_KEYWORDS = [
    *"dead lock Invoice dépôt depot key_word de%lock %log% c:\\tmp a]b db ЗАКАЗ [ 🔒_".split(),
    *["nowhere", "lock id", "%", "__", "d%d%d"],
]
_DATABASE_LISTS = [
    None,
    "",
    "ledger_core",
    "'orders_eu', [LEDGER_CORE] ,ledger_core,,nosuch, cold",
    "master,ssisdb, -depot_fr,\tdepot_fr,crm archive",
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_snapshot(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a snapshot and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_change_row(change_id, object_id, action, text, day, name="routine", db="shop"):
    """Build a change log row with event and arrival times on the given day of March 2025."""
    timestamp = datetime(2025, 3, day, tzinfo=UTC)
    return (
        change_id,
        db,
        object_id,
        1,
        0,
        name,
        *PROCEDURE,
        action,
        text,
        timestamp,
        timestamp,
    )


def cut(text: str, rng: random.Random, max_length: int) -> list[str]:
    """Split text into fragments of random length, some of which may be empty."""
    fragments = []
    while text:
        length = rng.randint(0, max_length)
        fragments = [*fragments, text[:length]]
        text = text[length:]
    return fragments


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate snapshot tables that cover data quality edge cases.

    The data includes duplicate, orphaned and unordered rows, name collisions, definitions split
    mid-word, and unterminated comments and strings. Fragments and changes are skewed to one object.
    """
    rng = random.Random(seed)
    choice = rng.choice
    databases = [*_DATABASES, "uncatalogued"]
    object_ids = [-3, 0, *range(1, 24), 2**40]

    def generate_text(n_words: int) -> str:
        return "".join(generate_word() + choice(_SEPARATORS) for _ in range(n_words))

    def generate_word() -> str:
        schema, name = choice(_SCHEMAS), choice(_NAMES)
        reference = choice(
            [f"{schema}.{name}", f"[{schema}].[{name}]", f"orders_eu.{schema}.{name}"]
        )
        return reference if rng.random() < 0.25 else choice(_WORDS)

    def generate_object_metadata() -> tuple:
        parent_id = choice([0, 0, 0, 1, choice(object_ids), 999])
        return (
            choice([1, 1, 2, 3, 9]),
            parent_id,
            choice(_NAMES),
            choice(_TYPES),
            choice(["THING", None]),
        )

    def generate_fragments(db: str, object_id: int) -> list[tuple]:
        is_hot_key = (db, object_id) == ("ledger_core", 1)
        fragments = cut(
            generate_text(700 if is_hot_key else 14),
            rng,
            20 if is_hot_key else choice([6, 200, 900]),
        )
        sampled = [
            (seq, fragment)
            for seq, fragment in enumerate(fragments, 1)
            if rng.random() > 0.03
        ]
        return [
            (db, object_id, seq, choice([fragment] * 20 + [None]))
            for seq, fragment in sampled
        ]

    def generate_change(change_id: int) -> tuple:
        key = choice(
            [("ledger_core", 1), *[(choice(databases), choice([*object_ids, 500]))] * 2]
        )
        changed_at = datetime(2025, 3, 13, tzinfo=UTC) + timedelta(
            hours=8 * rng.randrange(12)
        )
        received_at = changed_at + timedelta(seconds=choice([0, 60, 86_400, 86_401]))
        body = choice(
            [None, "", "🔒" * 4_000, "é" * 8_000 + "lock", *[generate_text(12)] * 12]
        )
        action = choice(["CREATE", "ALTER", "ALTER", "DROP"])
        return (
            change_id,
            *key,
            *generate_object_metadata(),
            action,
            body,
            changed_at,
            received_at,
        )

    def generate_saved_search(search_id: int) -> tuple:
        valid_keyword_lists = [rng.sample(_KEYWORDS, rng.randint(1, 3))] * 20
        return (
            search_id,
            choice(["flat", "detailed"] * 8 + [None, "Flat"]),
            choice(
                [
                    *valid_keyword_lists,
                    None,
                    [],
                    [""],
                    ["dead", None],
                    ["x" * 129],
                    ["dead", "DEAD"],
                ]
            ),
            choice([None, "all", "any"] * 5 + ["ALL"]),
            choice([None, "body", "both", "names"] * 4 + ["columns"]),
            choice([None, True, False]),
            choice(_DATABASE_LISTS),
        )

    def add_duplicates_and_shuffle(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[2]] * 40
        return rng.sample(rows, len(rows))

    def generate_statements(count: int) -> str:
        verbs = [
            "UPDATE",
            "insert into",
            "delete\nfrom",
            "merge",
            "select 1 from",
            "-- update",
        ]
        return "".join(
            f"{choice(verbs)} [log].w{rng.randrange(5)}\n" for _ in range(count)
        )

    keys = [(db, object_id) for db in databases for object_id in object_ids]
    tables = {
        "catalog_databases": list(_DATABASES.items()),
        "catalog_schemas": add_duplicates_and_shuffle(
            [
                (db, *row)
                for db in databases
                for row in enumerate(rng.sample(_SCHEMAS, 3), 1)
            ]
        ),
        "catalog_objects": add_duplicates_and_shuffle(
            [(*key, *generate_object_metadata()) for key in keys if key[1] != 23]
        ),
        "catalog_definitions": add_duplicates_and_shuffle(
            [row for key in keys for row in generate_fragments(*key)]
        ),
        "catalog_columns": add_duplicates_and_shuffle(
            [(*choice(keys), choice(_NAMES)) for _ in range(1_500)]
        ),
        **{
            table_name: [
                (db, name) for db in databases for name in rng.sample(_NAMES, 5)
            ]
            for table_name in (
                "broker_message_types",
                "broker_contracts",
                "broker_services",
            )
        },
        "watch_keywords": [(keyword,) for keyword in _KEYWORDS],
        "saved_searches": [generate_saved_search(search_id) for search_id in range(50)],
        "object_changes": add_duplicates_and_shuffle(
            [generate_change(change_id) for change_id in range(300)]
        ),
        "hit_reviews": [
            (
                review_id,
                *choice(keys[:60]),
                choice(_KEYWORDS),
                choice([True, False, None]),
            )
            for review_id in range(600)
        ],
    }
    # Add definitions that modify the same tables in different orders. Two tables share a name.
    for db in ("ledger_core", "cold", "MASTER"):
        tables["catalog_schemas"].append((db, 4, "log"))
        tables["catalog_objects"] += [
            (db, 600 + n, 4, 0, f"w{n % 5}", "U", None) for n in range(6)
        ]
        for object_id in range(604, 612):
            fragments = enumerate(cut(generate_statements(6), rng, 25), 1)
            tables["catalog_definitions"] += [
                (db, object_id, *fragment) for fragment in fragments
            ]
    return tables
