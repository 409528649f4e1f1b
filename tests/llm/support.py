"""Test helpers for generating synthetic text and corpora of edge-case documents."""

import random
import tracemalloc
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung ch ge ü keit ß zu ber pf ä".split(),
}


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    return " ".join(
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!",
    "12345",
    "one",
    "\x00 nul\x00inside \U0001f600 İstanbul STRASSE ſ K x y",
    "漢字だけの文章" * 300,
    "a" * 30_000,
    "again and " * 4_000,
    prose(0, 60_000),
]


def make_documents_df(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    return make_df(
        spark,
        texts.items() if isinstance(texts, dict) else enumerate(texts),
        "doc_id long, text string",
    )


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's output columns and the package's temporary columns."""
    names = (
        *output_columns,
        "id",
        "fields",
        "findings",
        "count",
        "digest",
        "label",
        "_salt",
        "with.dot",
    )
    return df.withColumns(
        {name: F.lit("extra") for name in names}
        | {"tags": F.create_map(F.lit("a"), F.lit(1))}
    )


@contextmanager
def allocating_under(limit_bytes: int) -> Iterator[None]:
    """Assert that peak memory allocated by Python and NumPy inside the block stays below ``limit_bytes``."""
    tracemalloc.start()
    try:
        yield
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < limit_bytes, f"{peak:,} bytes at the peak"


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the four corpus tables as Parquet files. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
