"""Exact token counts of a corpus, for every context limit at once.

Documents are aggregated by their encoded length. That histogram is tiny, and its suffix sums
answer totals, quantiles and what truncation would keep, without another pass over the texts.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.frames import group_key, clean_text
from orderhouse.llm.words import chunk_slices
from orderhouse.runtime import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# How byte-level BPE cuts a text before merging. White space at the very end has a branch of its
# own, which matches the same but needs no backtracking.
_PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
_LONG_WHITESPACE_LENGTH = 500_000
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE = re.compile(
    rf"(?<!{_WHITESPACE}){_WHITESPACE}{{{_LONG_WHITESPACE_LENGTH},}}+(?!\Z)"
)

_LENGTHS_PER_BLOCK = 1024


def vocabulary_path(name: str = DEFAULT_VOCABULARY, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default that in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add or replace ``n_tokens``, the encoded length of each whole text.

    Null and empty texts have 0 tokens. Special tokens are neither added nor recognised in a text.

    Args:
        vocabulary: The path of a ``.tiktoken``, ``.json`` or SentencePiece ``.model`` file. It is
            read where the job is submitted and sent to the executors.
    """
    path = Path(vocabulary)
    if path.suffix not in _TOKENIZER_LOADERS:
        raise ValueError(
            f"A vocabulary file must end in one of {', '.join(_TOKENIZER_LOADERS)}: {path}"
        )
    load = _TOKENIZER_LOADERS[path.suffix]
    content = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf("long")
    def count_tokens(pieces: Iterator[pa.Array]) -> Iterator[pa.Array]:
        length_of = load(content.value)
        for texts in pieces:
            each = (
                text
                for chunk in chunk_slices(texts)
                for text in texts[chunk].to_pylist()
            )
            yield pa.array(map(length_of, each), pa.int64())

    return docs.withColumn("n_tokens", count_tokens(clean_text()))


def length_histogram(counted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate documents by ``n_tokens``, overall or per value of the columns ``by``.

    Repeated rows count each time, null is a value of ``by`` like any other, and an empty table
    gives an empty histogram.

    Returns:
        Per length ``n_tokens``: its ``documents``; the suffix sums ``documents_at_least`` and
        ``tokens_at_least`` over this and all greater lengths; ``total_documents`` and
        ``total_tokens``; ``quantile``, the share of documents that are no longer; and
        ``truncated_tokens``, what is left when every document is cut at this length.
    """
    length = F.col("n_tokens")
    documents = F.col("documents")
    counts = counted.groupBy(*by, length).agg(F.count("*").alias("documents"))
    counts = materialize(counts, "lengths").withColumns(
        {"_group": group_key(*by), "_block": F.floor(length / _LENGTHS_PER_BLOCK)}
    )

    # Suffix sums run within blocks of lengths and over the blocks' sums, so no window is long.
    group = Window.partitionBy("_group")
    later_blocks = group.orderBy(F.desc("_block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    in_block = Window.partitionBy("_group", "_block").orderBy(length.desc())
    blocks = (
        counts.groupBy("_group", "_block")
        .agg(
            F.sum(documents).alias("documents"),
            F.sum(documents * length).alias("tokens"),
        )
        .select(
            "_group",
            "_block",
            F.zeroifnull(F.sum("documents").over(later_blocks)).alias(
                "_documents_later"
            ),
            F.zeroifnull(F.sum("tokens").over(later_blocks)).alias("_tokens_later"),
            F.sum("documents").over(group).alias("total_documents"),
            F.sum("tokens").over(group).alias("total_tokens"),
        )
    )
    documents_at_least = F.col("_documents_later") + F.sum(documents).over(in_block)
    tokens_at_least = F.col("_tokens_later") + F.sum(documents * length).over(in_block)
    no_longer = F.col("total_documents") - documents_at_least + documents
    cut_off = tokens_at_least - length * documents_at_least
    return counts.join(blocks, ["_group", "_block"]).select(
        *by,
        length,
        documents,
        documents_at_least.alias("documents_at_least"),
        tokens_at_least.alias("tokens_at_least"),
        "total_documents",
        "total_tokens",
        (no_longer / F.col("total_documents")).alias("quantile"),
        (F.col("total_tokens") - cut_off).alias("truncated_tokens"),
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Per ``context_limit``, the ``documents_cut`` by it and the ``truncated_tokens`` left."""
    limit = F.col("context_limit")
    is_cut = F.col("n_tokens") > limit
    documents_cut = F.max(F.when(is_cut, F.col("documents_at_least")).otherwise(0))
    their_tokens = F.max(F.when(is_cut, F.col("tokens_at_least")).otherwise(0))
    left = F.max("total_tokens") - their_tokens + limit * documents_cut
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(*by, limit)
        .agg(documents_cut.alias("documents_cut"), left.alias("truncated_tokens"))
    )


def length_quantiles(
    histogram: DataFrame, shares: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Per ``share``, the smallest ``n_tokens`` that at least that share of documents fit into."""
    return (
        histogram.withColumn(
            "share", F.explode(F.lit(list(shares)).cast("array<double>"))
        )
        .filter(F.col("quantile") >= F.col("share"))
        .groupBy(*by, "share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _load_tiktoken(content: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(n)
        for token, n in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(part)) for part in _split_long_whitespace(text)
    )


def _split_long_whitespace(text: str) -> list[str]:
    """Cut a text before the last character of each huge blank, where a piece ends anyway.

    Backtracking through such a blank would overflow the stack of the pattern matcher.
    """
    if len(text) <= _LONG_WHITESPACE_LENGTH:
        return [text]
    cuts = [blank.end() - 1 for blank in _LONG_WHITESPACE.finditer(text)]
    return [text[start:end] for start, end in zip([0, *cuts], [*cuts, len(text)])]


def _load_huggingface(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_TOKENIZER_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
