"""Small test corpora and helpers. All text is synthetic."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "tö", "vé", "zu")


def generate_text(
    seed: int, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Null and empty texts, null and duplicate IDs, duplicate rows, special characters, a long text and a long word.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c\n"),
    (4, "One"),
    (5, "Two  words\n"),
    (
        6,
        "ÀÉ İ ß Σ  x  y\u0085 é. 漢字、かな 🙂🙂 a\x00b\x1c c it's 3.14 <|endoftext|>  <|endoftext|>!",
    ),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40)),
    (7, generate_text(8, 30)),
    (None, generate_text(9, 25)),
    (None, None),
    (-10, "\n".join(generate_text(line, 35) for line in range(2_000))),
    (2**62, "x" * 20_000),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_NAMES = (
    "key",
    "id",
    "count",
    "word",
    "line",
    "part",
    "token",
    "root",
    "rank",
    "one",
    "a.b",
    "SCORE",
    "kept",
)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [
        pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_NAMES})


def unchanged_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that still hold the sentinel value set by `with_conflicting_columns`."""
    columns = df.toArrow().to_pydict()
    return {
        name for name in CONFLICTING_NAMES if set(columns.get(name, ())) == {"mine"}
    }


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison, converting lists to tuples."""
    values = df.select(*(columns or "*")).toArrow().to_pydict().values()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in zip(*values, strict=True)
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def write_corpus(output_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    """Return the token IDs from encoding each full text directly with the `tokenizers` library."""
    tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
