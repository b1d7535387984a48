"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from itertools import accumulate, product

import duckdb

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(VOCABULARY))))

# Column names that the operators use internally.
CLASHING_NAMES = """
    sort_id text_hash document row group count score fingerprint component_id start end spans
    starts ends owner repository secret vector distance weight fold toxic route shard host cohort
    sha1 first_id is_first removed item_id n_words _salt
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and lines of synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def perturb_text(text: str, seed: int, fraction: float) -> str:
    """Replace approximately ``fraction`` of the words in ``text`` with random words."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(VOCABULARY) if rng.random() < fraction else w for w in text.split()
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, "\ufeffÜnï cöde  İß \U0001f69a 中文，字 \x00 \x1c \x85 <|endoftext|> ΟΔΟΣ"),
    (905, generate_text(905, 120)),
    (905, generate_text(905, 120)),
    (906, generate_text(906, 70)),
    (906, generate_text(907, 70)),
    (None, generate_text(908, 80)),
    (None, generate_text(909, 80)),
    (None, None),
    (-5, generate_text(910, 60)),
    (911, generate_text(911, 30_000)),
    (912, "x" * 50_000),
]


def with_clashing_columns(df):
    extra_columns = (
        f"'extra' AS `{name}`" for name in CLASHING_NAMES if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns, "1 AS `odd.name`")


def documents(spark, rows):
    """Build a DataFrame from ``(id, text[, lang[, source]])`` rows, adding clashing columns."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_clashing_columns(spark.createDataFrame(padded_rows, schema).coalesce(3))


def pages(spark, rows):
    schema = "page_id long, url string, html string"
    return with_clashing_columns(spark.createDataFrame(rows, schema).coalesce(3))


def to_multiset(df, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def run_sql(data_dir, table: str, statement: str):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()
