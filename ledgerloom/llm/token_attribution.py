"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding sections one by one gives other tokens than training sees. Here the whole text is encoded
once, every token is mapped back to the bytes it stands for, and the spans of tokens and sections are
joined. A token over a boundary counts for the section in which its middle lies, and for the earlier one if
its middle is a boundary. Of two sections that is the one that holds more of it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.text_arrays import slices, text_bytes
from ledgerloom.llm.token_ids import encoder


def attribute(token_bytes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens per section, from the size of each token and the place where each section ends."""
    stop = np.cumsum(token_bytes)
    middle = 2 * stop - token_bytes  # twice the middle of the token
    section = np.searchsorted(2 * ends, middle, "left")
    return np.bincount(np.minimum(section, len(ends) - 1), minlength=len(ends))


def paragraph_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, paragraph, start, stop, n_tokens) for every line of every text, empty lines among them.

    ``start`` and ``stop`` count characters, and the line feed belongs to the line it ends. The
    counts of a text add up to the tokens of its encoding. Null and empty texts have one empty
    paragraph without tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for part in slices(batches, "text"):
            data, at = text_bytes(part["text"])
            feeds = np.flatnonzero(data == 10) + 1
            upto = np.r_[0, np.cumsum(data & 0xC0 != 0x80)]
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            ids = encode.encode([text or "" for text in part["text"].to_pylist()])
            for i, own in enumerate(ids):
                inner = feeds[np.searchsorted(feeds, at[i], "right") : np.searchsorted(feeds, at[i + 1], "left")]
                edges = np.r_[at[i], inner, at[i + 1]]
                counts = attribute(encode.n_bytes[own], edges[1:] - at[i])
                place = upto[edges] - upto[at[i]]
                for column, values in zip(columns, (np.full(len(counts), i), np.arange(len(counts)), place[:-1], place[1:], counts)):
                    column.append(values)
            row, *rest = (np.concatenate(column) for column in columns)
            arrays = [part["doc_id"].take(pa.array(row)), *(pa.array(x.astype(np.int32)) for x in rest)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "paragraph", "start", "stop", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, paragraph int, start int, stop int, n_tokens int")


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every paragraph, with the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return paragraph_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
