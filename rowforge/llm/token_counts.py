"""Token counts of whole texts.

Texts reach the tokenizer in batches of about equal bytes, long ones split at
boundaries that no token crosses; only lengths come back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rowforge.llm.frames import without_named
from rowforge.llm.tokenizers import remembered_lengths
from rowforge.llm.words import byte_balanced, utf8_texts
from rowforge.session import table

#: Bytes of text whose parts are held at once.
BATCH_BYTES = 4 << 20
TOKEN_LIMIT = 4096


def token_lengths(texts: list[str], tokenizer: str) -> list[int]:
    """Tokens of each text, without special tokens added at its ends."""
    lengths = remembered_lengths(tokenizer)
    parted = [lengths.model.parts(text) for text in texts]
    lengths.learn(parted)
    tail = len(lengths.model.tail)
    return [
        sum(map(lengths.__getitem__, parts)) + (tail if len(parts) > 1 and not parts[-1] else 0) for parts in parted
    ]


def with_token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` other than the text, then ``n_bytes`` and ``n_tokens``.

    A null text counts as empty: no bytes, no tokens. The tokenizer file must
    lie at the same path on every executor. Columns of ``docs`` that bear one of
    the added names are replaced.
    """
    docs = without_named(docs, "n_bytes", "n_tokens", but=text_col)
    kept = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8_texts(batch.column(len(kept)))
            counts: list[int] = []
            for part in byte_balanced(texts, BATCH_BYTES):
                counts += token_lengths([text.decode() for text in texts[part]], tokenizer)
            sizes = pa.array([len(text) for text in texts], pa.int64())
            columns = [*batch.columns[: len(kept)], sizes, pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_bytes", "n_tokens"])

    added = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    return docs.select(*kept, text_col).mapInArrow(run, StructType([*(docs.schema[c] for c in kept), *added]))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one 4096-token context."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
