"""Helpers for building small test corpora. All text is synthetic."""

import json
import os
import random
from contextlib import contextmanager

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import from_json, inline, lit

SENTENCEPIECE_MODEL_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
)
BPE_MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "  two  spaces   and a tail  ",
    "İSTANBUL ÉCOLE Straße \u212a",
    "漢字 かな 😀 👩\u200d👩\u200d👧 e\u0301",
    "nul\x00byte \x1f \x7f \x85 next\u00a0\u00a0 line\u2028 \u3000wide \ufeff \ufffd",
    "it's   don't 'll 12 34.5 ▁marked▁▁ <s> </s> <|endoftext|> x<|endoftext|>y",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row path blob document words word count hash place link slot depth bucket group data "
    "offset start length ids pool fingerprint findings kept keep_id score best token host rule"
).split()


def random_text(
    rng, n_words, syllables=("an", "er", "th", "on", "re", "is", "ou", "le", "ç", "ü")
):
    """Generate `n_words` space-separated words from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(spark, rows, schema, add_conflicts=True):
    """Build a three-partition DataFrame, by default adding columns to test name collisions."""
    columns = [field.split()[0] for field in schema.split(", ")]
    rows_json = lit(json.dumps([dict(zip(columns, row, strict=True)) for row in rows]))
    df = spark.range(1).select(inline(from_json(rows_json, f"array<struct<{schema}>>")))
    extra_columns = {
        name: lit("?")
        for name in CONFLICTING_COLUMNS
        if add_conflicts and name not in columns
    }
    return df.repartition(3).checkpoint().withColumns(extra_columns)


def make_documents_df(spark, rows):
    """Build a DataFrame from `(doc_id, text)` rows."""
    return table(spark, rows, "doc_id long, text string")


def assign_shuffled_ids(texts, seed=0):
    """Return `(id, text)` pairs with unique random IDs, which may be negative."""
    ids = random.Random(seed).sample(range(-5, 3 * len(texts)), len(texts))
    return list(zip(ids, texts, strict=True))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        yield plans
