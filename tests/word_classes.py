"""Sample snapshot vocabulary grouped by semantic class, used to evaluate keyword suggestions."""

import re

from catalogsift.operators.topics import SQL_STOP_WORDS

WORD_CLASSES = {
    "business records": """
        account asset audit backlog batch berth bonus booking border branch budget café campaign
        cargo carrier catalog claim contract coupon crate customer deadline depot device discount
        driver dépôt forecast gebühr invoice item journal lease ledger lockbox locker manifest meter
        order outbox pallet parcel payment permit plan policy port price quota rate reading receipt
        refund region reorder report resume roster route résumé salary segment sensor shift shipment
        stock supplier survey tariff tenant ticket vehicle vendor voucher warranty заказ остаток
        склад 在庫""",
    "locking": """
        applock block commit dead deadlock exclusive getapplock isolation lock nolock readpast
        rollback rowlock timeout tran trancount transaction uncommitted updlock""",
    "private data": "api birth card email hash login passport password phone secret tax token",
    "actions": """
        apply approve archive build cancel check close copy export fix generate get import load
        match merge migrate post purge rank refresh release send split sync transfer""",
    "remarks": "fixme hack note obsolete old todo",
    "SQL": " ".join(SQL_STOP_WORDS)
    + " cmdshell delay executesql getdate identity newid openrowset rowcount truncate waitfor",
}


def classes_of(text: str) -> set[str]:
    """Return the semantic classes of all words in a keyword or suggestion."""
    words = re.findall(r"[^\W\d_]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", text).lower())
    return {
        name
        for name, members in WORD_CLASSES.items()
        if set(members.split()) & set(words)
    }
