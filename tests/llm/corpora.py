"""Small test corpora. All texts are synthetic, and some are intentionally corrupted."""

import random
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bandfunnel.llm.corpus import SCHEMAS
from bandfunnel.sources.tables import create_literal_df

_SYLLABLES = "ka lo mé ni su ta ro be wü da".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key document group words spans kept count value offset block shard slot score n_words slice_no".split()

BENCHMARK_ITEMS = [
    (1, "Which of these ten fine rivers runs through the old town of Ulm?"),
    (10, "which of these ten fine rivers runs through the old harbour"),
    (2, "Zwölf Äpfel, drei Birnen"),
    (2, "Zwölf Äpfel, drei Birnen"),
    (3, "xylophone"),
    (4, "?!"),
    (5, None),
    (None, "an item that has lost its id"),
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    return (
        "".join(rng.choice(WORDS) + rng.choice(separators) for _ in range(words))
        .strip()
        .capitalize()
    )


def make_edge_case_documents() -> list[tuple]:
    """Build ``documents`` rows with nulls in every column, duplicate texts, rows and IDs, and edge-case texts."""
    shared_passage = prose(900, 70)
    texts = [
        *(
            None,
            "",
            " \n\t",
            "one",
            "Two words",
            "a\x00b\x1cc d  e　\n f\x85 g",
            "😀 日本語 é ́x",
        ),
        *(prose(seed) for seed in range(40)),
        *(
            prose(1),
            prose(1),
            prose(1).upper(),
            prose(41, 900),
            prose(41, 900) + " more",
            prose(42, 50_000),
        ),
        *(
            f"{prose(seed, 60)} {shared_passage} {prose(-seed - 1000, 20)}"
            for seed in range(50, 55)
        ),
        *(
            "a" * 700,
            "Er " * 300,
            "same line\n \nsame line\n \nsame line\r\nother",
            "x <|endoftext|> y  \n\n z ",
        ),
        f"{prose(60)} WHICH of these, ten fine-rivers runs through the old town {prose(61)} Xylophone",
        f"{prose(62)} of these ten fine rivers runs through the old. zwölf Äpfel drei birnen xylophones",
        f"{prose(63)} an item that has lost its id",
        " ".join(f"{word}###" for word in prose(64).split()),
    ]
    rows = [
        (
            3 * i - 20,
            text,
            ["en", "de", None][i % 3],
            ["a", "a", "b", None][i % 4],
            text and len(text),
        )
        for i, text in enumerate(texts)
    ]
    rows = [(*row[:4], row[4] or None) for row in rows]
    null_id_rows = [
        (None, prose(70), "en", "a", 9),
        (None, prose(71), None, None, None),
        (None, prose(2), "en", "a", 9),
    ]
    return [
        *rows,
        rows[12],
        rows[12],
        (rows[13][0], prose(72), "de", "b", -5),
        *null_id_rows,
        (None,) * 5,
    ]


def write(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    arrow_types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, arrow_types[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def fetch_sql_rows(corpus_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).fetchall()


def read_document_texts(corpus_dir: str) -> list[tuple[int | None, str]]:
    """Return each document's ID and text, replacing null text with an empty string."""
    return fetch_sql_rows(
        corpus_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def create_documents_df(
    spark: SparkSession, texts: list[str], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs from 0 and conflicting columns."""
    rows = [(doc_id, text, "en", "a", len(text)) for doc_id, text in enumerate(texts)]
    return with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMAS["documents"]).repartition(partitions)
    )
