"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    row key added spans score size count copies first fingerprint licence n_words n_tokens kept
    segment digest stratum good cutoffs toxic term group place _salt a.b
""".split()


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from texts (numbered from 0) or tuples of leading columns."""
    tuples = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        {"lang": "en", "source": "web"} | dict(zip(SCHEMA.names, row)) for row in tuples
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(
        num_partitions
    )


def with_conflicting_columns(df):
    """Add the conflicting columns as maps, which Spark can neither hash nor compare."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.create_map(F.lit(1), F.lit("theirs")))
    )


def random_text(seed, num_words, vocabulary=5000):
    """Generate a string of random words containing only letters."""
    rng = random.Random(seed)
    to_letters = str.maketrans("0123456789", "bdkmnaeiou")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(to_letters) for _ in range(num_words)
    )


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def open_corpus(data_dir):
    conn = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
