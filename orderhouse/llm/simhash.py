"""Grouping near-duplicate documents by their SimHash fingerprints (Charikar, STOC 2002)."""

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.anchors import link_fingerprints
from orderhouse.llm.frames import text_udf, select_documents, row_key, clean_text
from orderhouse.llm.words import as_bytes
from orderhouse.operators.components import connected_components
from orderhouse.operators.skew import lookup
from orderhouse.runtime import materialize

_HASH_SEED = 42
# Each fingerprint turns into some 170 replicas, so tasks get far fewer than a scan would give them.
_FINGERPRINTS_PER_TASK = 100_000


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a non-null text, as a signed 64-bit integer.

    A-Z is lower-cased and words are separated by ASCII white space. A bit is set if it is set in
    the XXH64 hashes of more than half of the text's shingles, repeats included, so a tie gives 0.
    A text shorter than a shingle is one shingle, and one without words has the fingerprint 0.
    """

    def of_text(text: bytes) -> int:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(votes > len(hashes) // 2).tobytes(), signed=True
        )

    def of_texts(texts: pa.Array) -> list[int]:
        return [of_text(text) for text in as_bytes(texts)]

    return text_udf(of_texts, "long")(text)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group the documents that chains of fingerprints within ``max_distance`` bits connect.

    Equal fingerprints are collapsed before any comparison, so exact copies cost next to nothing.
    There is one row per input row, repeated ones included. Null and empty texts share the
    fingerprint 0 and so are one group. A null id names a group only if it has no other.

    Returns:
        ``doc_id``, its row ``key``, ``fingerprint``, the group's smallest id as ``component_id``,
        and the row key of the group's ``keeper``: the row with that id, or if there are several,
        with the smallest key.
    """
    value = fingerprint(clean_text(), shingle_words).alias("fingerprint")
    signed = materialize(
        docs.select("doc_id", row_key().alias("key"), value), "fingerprints"
    )
    first = F.min(
        F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "key")
    ).alias("first")
    distinct = materialize(signed.groupBy("fingerprint").agg(first), "distinct")

    cores = docs.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, math.ceil(distinct.count() / _FINGERPRINTS_PER_TASK))
    spread = distinct.select("fingerprint").repartition(tasks, "fingerprint")
    roots = connected_components(link_fingerprints(spread, max_distance))
    roots = roots.withColumnRenamed("node", "fingerprint")

    linked = distinct.join(roots, "fingerprint")
    leaders = materialize(
        linked.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
    )
    led = lookup(roots, leaders, "root", "inner").select("fingerprint", "leader")
    leader = F.coalesce("leader", "first")
    groups = distinct.join(led, "fingerprint", "left").select(
        "fingerprint", leader.doc_id.alias("component_id"), leader.key.alias("keeper")
    )
    grouped = lookup(signed, materialize(groups, "groups"), "fingerprint", "inner")
    return grouped.select("doc_id", "key", "fingerprint", "component_id", "keeper")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row of each group, that with the smallest id, with all its columns.

    Of repeated rows one stays, and so does one of all the null and empty texts.
    """
    grouped = group_near_duplicates(docs, shingle_words, max_distance)
    decisions = grouped.withColumn(
        "copies", (F.col("key") == F.col("keeper")).cast("int")
    )
    return select_documents(docs, row_key(), decisions).select("row.*")
