"""A small synthetic test corpus with three artificial languages and edge-case rows."""

import random
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threatsift.schemas import DOCUMENTS_SCHEMA

SYLLABLES = {
    "ka": ["ka", "ki", "ro", "mu", "sa", "te", "no", "ya", "shi", "ku"],
    "lé": ["lé", "eau", "vre", "ion", "ç", "que", "ois", "ment", "è", "dou"],
    "zh": ["ж", "ов", "ни", "стр", "ая", "пол", "ет", "ый", "до", "ка"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "block",
        "count",
        "draw",
        "group",
        "identity",
        "kept",
        "node",
        "offset",
        "position",
    ),
    *(
        "range_no",
        "row",
        "score",
        "shard",
        "size",
        "start",
        "step",
        "stratum",
        "toxic",
        "words",
    ),
]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "ka"
    source: str | None = "web"


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def prose(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 9 + "\n") for word in words).strip()


def make_plain_docs(count: int, seed: int = 0, most_words: int = 200) -> list[Doc]:
    rng, docs = random.Random(seed), []
    for doc_id in range(count):
        lang = rng.choice(list(SYLLABLES))
        source = rng.choice(["web", "web", "books", "code", "News", "été"])
        docs.append(
            Doc(doc_id, prose(rng, rng.randint(25, most_words), lang), lang, source)
        )
    return docs


def make_edge_case_docs() -> list[Doc]:
    rng = random.Random(1)
    duplicate_doc = Doc(1010, prose(rng, 60))
    return [
        Doc(1000, None),
        Doc(1001, ""),
        Doc(1002, " \t\r\n\x0b\x0c "),
        Doc(1003, "Ka", None, None),
        Doc(1004, "12 345 !?", "ka", None),
        Doc(1005, prose(rng, 30_000)),
        Doc(1006, "x" * 70_000),
        Doc(1007, "Été  İ ΟΔΟΣ  é   🙂\x00 東京　 it's <|endoftext|> \n\n end\n"),
        Doc(1008, prose(rng, 40), None, None),
        duplicate_doc,
        duplicate_doc,
        duplicate_doc._replace(doc_id=1011),
        Doc(None, prose(rng, 30)),
        Doc(-(1 << 62) - 1, prose(rng, 30)),
        Doc((1 << 62) + 1, prose(rng, 30)),
    ]


def table(docs: list[Doc]) -> pa.Table:
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    rows = [
        doc._asdict() | {"n_chars": doc.text and len(doc.text) or 0} for doc in docs
    ]
    return pa.Table.from_pylist(rows, pa.schema(zip([*Doc._fields, "n_chars"], types)))


def create_docs_df(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    return spark.createDataFrame(table(docs), DOCUMENTS_SCHEMA).withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS}
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
