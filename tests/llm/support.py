"""Synthetic corpus builders and plain Python text helpers for tests."""

import random
import re
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row row_key key size range rank offset node root words position shingle count keeper
text_hash toxic width passes block run part place label shape id terms""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_lowercase_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_text(seed, n_words, vocabulary=5000):
    """Generate `n_words` random words from a synthetic vocabulary of the given size."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aeioubdklm")
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(str(word_id).translate(digits_to_letters) for word_id in word_ids)


def documents(spark, *rows):
    return make_df(spark, "doc_id long, text string", *rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def run_sql(statement, **tables):
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()
