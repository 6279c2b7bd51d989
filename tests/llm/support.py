"""Helpers for building small test corpora. All generated text is synthetic."""

import base64
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

TEXT_SCHEMA = "doc_id long, text string"
# Split even small inputs into multiple Arrow batches.
TINY_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
# Names that collide with the operators' own columns, plus some that need quoting.
CLASHING_COLUMNS = (
    *"anchor before block blocks bounds bucket component content copy count cut digest".split(),
    *"discard earlier end epoch fingerprint grade kept key kind lane name node position".split(),
    *"rank removed SCORE seeded size spans start text_hash toxic value variant".split(),
    *("_extra_0", "a.b", "back`tick"),
)


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def unknown_language_texts() -> list[str]:
    """Return out-of-distribution texts: non-Latin scripts, encoded data and random letters."""
    rng = random.Random(1)
    non_latin_texts = [
        "Это совсем другой язык. ",
        "هذه لغة أخرى تماما ",
        "यह एक अलग भाषा है। ",
        "这是另一种语言。",
    ]
    encoded_texts = [
        base64.b64encode(rng.randbytes(600)).decode(),
        rng.randbytes(300).hex(),
    ]
    return [
        *(text * 9 for text in non_latin_texts),
        *encoded_texts,
        random_text(rng, 90, "abcdefghijklmnopqrstuvwxyz"),
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, TEXT_SCHEMA, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_extra_columns_preserved(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    """Assert that ``replaced_columns`` are overwritten and all other clashing columns are unchanged."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    table = result_df.toArrow()
    preserved_columns = [
        name for name in CLASHING_COLUMNS if name.lower() not in replaced_columns
    ]
    assert {
        value for name in preserved_columns for value in table[name].to_pylist()
    } == {"mine"}
    assert all("mine" not in table[name].to_pylist() for name in replaced_columns)


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))
