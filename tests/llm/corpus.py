"""Helpers for building small test corpora. All texts are synthetic, including the malformed ones."""

from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import product
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderline.sql_specs import load_sql_spec
from tests.builders import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_COMMON_WORDS = "the of and to in a is that it for".split()
_SYLLABLES = "ka lo mi ren sa tu vo nel pe dra".split()
_WORDS = [
    *_COMMON_WORDS,
    *("".join(parts) for n in (2, 3) for parts in product(_SYLLABLES, repeat=n)),
]
_WEIGHTS = [1 / (rank + 2) for rank in range(len(_WORDS))]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tWORDS \n",
    "nul\x00byte no\xa0break\x85next line\x1ffield",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ é ́ ﬁ 😀😀 漢字かな ▁mark <s> <|endoftext|> it's",
    "x" * 5000,
    "same " * 700,
]

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """kept count block key id others document words n_words n_removed fingerprint size piece
    grade profile family gram node vector list is_trusted ids length offset common reason""".split()


def generate_text(rng: Random, n_words: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    words = rng.choices(_WORDS, _WEIGHTS, k=n_words)
    sentences = [
        " ".join(words[i : i + 11]).capitalize() + "." for i in range(0, n_words, 11)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).rstrip()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of English documents from (doc_id, text) pairs."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, "en", None, len(text or "")) for i, text in rows],
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' column names, plus one that needs escaping."""
    return df.select(
        "*", *[lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b`c"]]
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def fetch_spec_rows(data_dir: str, name: str) -> list[tuple]:
    """Run the named SQL spec against the corpus tables in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        return connection.execute(load_sql_spec(name)).fetchall()
