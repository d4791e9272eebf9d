"""Small test corpora built from synthetic words."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plantlake.llm.corpus import CORPUS_SCHEMAS
from plantlake.sources.inputs import get_input_path
from plantlake.sources.literal import create_local_dataframe
from tests.support import get_input_dir

SYLLABLES = "ba be bi do du fa ge hi ko la me nu pé qua ro si tü va wo ze".split()


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng = random.Random(str(seed))
    words = text.split()
    for new_word in random_words(num_edits, seed):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[new_word + "x"], [], [words[index], new_word + "x"]]
        )
    return " ".join(words)


# Null, empty and blank texts, unusual characters, a very long text, duplicate rows, and null or duplicate ids.
EDGE_CASE_ROWS = [
    (-7, None),
    (9001, ""),
    (9002, " \t\n\x0b\x0c\r "),
    (9003, "x"),
    (
        9004,
        "\ufeffÜnï İß ΟΔΟΣ é 中文 😀😀 a b c\u3000d\x00e\x1f <|endoftext|> {{ }}\r\n\r\n  it's  1,234.5 ",
    ),
    (9005, "\n".join(prose(20, line) for line in range(2000))),
    (9006, "z" * 5000),
    (9007, prose(60, "twice")),
    (9007, prose(60, "twice")),
    (9008, prose(70, "one of two")),
    (9008, prose(50, "other of two")),
    (None, prose(80, "no id")),
    (None, prose(60, "twice")),
    (None, None),
    (2**62, prose(40, "large id")),
]

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "key found host kept leaks secrets toxicity licenses measures signature node leader bucket copy_no owner checksum "
    "start end length state ids n k n_words removed range score sequence_id _salt _salts _key"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, None, (*source, None)[0], len(text or ""))
        for doc_id, text, *source in rows
    ]
    return create_local_dataframe(spark, records, CORPUS_SCHEMAS["documents"]).coalesce(
        partitions
    )


def add_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns or require quoting."""
    return rows.select(
        "*", *(lit(name).alias(name) for name in [*CLASHING_NAMES, "a.b"])
    )


def read_input_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        get_input_path(get_input_dir(scale), table), columns=list(columns)
    )
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
