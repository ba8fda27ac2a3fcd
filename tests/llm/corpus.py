"""Small synthetic corpora and reference implementations for testing the operators."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ballotry.session import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size lot origin stretch document epoch position site evidence keep text_hash fingerprint node component_id "
    "spans path doc variant stretches rank ids vector label copies payload page identity original count key row kept"
).split()


def make_df(spark, rows, schema="doc_id long, text string", partitions=3):
    """Build a repartitioned DataFrame from ``rows``, adding columns that collide with the operators' internal names."""
    struct = StructType.fromDDL(schema)
    df = create_local_df(spark, [dict(zip(struct.names, row)) for row in rows], struct)
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in struct.names
    }
    return df.repartition(partitions).withColumns(extra_columns)


def prose(seed, word_count, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(word_count))


def make_edge_case_documents(first_id=9000):
    """Return rows covering null, blank and very long text, special characters, duplicate rows and IDs, and a null ID."""
    shared_text = prose("shared", 40)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Ünï cödé 😀 İ K x\x00y\x1cz",
        "a " * 300,
        prose("long", 120_000),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        (first_id + 50, shared_text),
        (first_id + 50, shared_text),
        (first_id + 50, "other " + shared_text),
        (None, shared_text),
    ]


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def min_reachable_ids(ids, has_edge):
    """Return the smallest non-null ID in each node's connected component. Nodes are indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
