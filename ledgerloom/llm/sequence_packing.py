"""Packing documents into training sequences by best fit over several capacities at once.

A sequence has room for tokens, documents and attention cost (the sum of squared piece lengths).
Pieces go longest first. Among the sequences that can take a piece under every capacity, those
with the fewest tokens left come first, and among them the one whose remaining room, as a weighted
vector, is shortest after the piece is in.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.text_arrays import slices
from ledgerloom.llm.token_ids import encoder
from ledgerloom.session import stage_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Pieces packed together in one task; more gain next to nothing in fill.
GROUP_PIECES = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False, row_col: str | None = None) -> DataFrame:
    """Tokens of each document (doc_id, text) and an end mark, cut into pieces of at most ``size`` tokens.

    Only the first piece of a document may be shorter. A null text counts as empty. ``with_ids``
    adds the token ids themselves as an array. ``row_col`` names a column of unique longs to pass on, which
    tells the pieces of rows with equal or null ids apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for part in slices(batches, "text"):
            texts = [text or "" for text in part["text"].to_pylist()]
            rows, ids_of, from_row = [], [], []
            for row, (doc_id, ids) in enumerate(zip(part["doc_id"].to_pylist(), encode(texts))):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    from_row.append(row)
                    if with_ids:
                        ids_of.append(ids[start:stop])
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                at = np.cumsum([0, *map(len, ids_of)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(at, pa.array(np.concatenate(ids_of).astype(np.int32))))
                names.append("ids")
            if row_col:
                columns.append(part[row_col].take(pa.array(from_row)))
                names.append(row_col)
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = PIECES + (", ids array<int>" if with_ids else "") + (f", {row_col} long" if row_col else "")
    return docs.select("doc_id", "text", *([row_col] if row_col else [])).mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, tokens: int, documents: int, cost: int, weights: tuple[float, float] = (1.0, 1.0)) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece. Sequences in the same state are one candidate.

    ``documents`` and ``cost`` limit the pieces of a sequence and their summed squares; a piece that
    exceeds a capacity by itself gets a sequence of its own.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[dict[tuple[int, int], list[int]]] = [defaultdict(list) for _ in range(tokens + 1)]
    filled, used = 0, 0  # bit t of filled: some sequence has t tokens left
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        square, found = length * length, None
        above = filled >> length
        while above and found is None:
            left = length + (above & -above).bit_length() - 1
            fits = [state for state in room[left] if state[0] >= 1 and state[1] >= square]
            if fits:
                found = min(fits, key=lambda s: weights[0] * ((s[0] - 1) / documents) ** 2 + weights[1] * ((s[1] - square) / cost) ** 2)
            else:
                above = (filled >> (left + 1)) << (left + 1 - length)
        if found is None:
            number, left, found = used, tokens, (documents, cost)
            used += 1
        else:
            states = room[left]
            number = states[found].pop()
            if not states[found]:
                del states[found]
                if not states:
                    filled &= ~(1 << left)
        sequence[i], offset[i] = number, tokens - left
        rest = left - length
        if rest > 0:
            room[rest][(found[0] - 1, found[1] - square)].append(number)
            filled |= 1 << rest
    return sequence, offset


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int | None = None, cost: int | None = None, row_col: str = "doc_id") -> DataFrame:
    """``pieces`` (doc_id, piece, length and more) with their sequence_id and offset.

    Pieces are dealt at random into groups of about 100,000, each packed in a task of its own.
    ``row_col`` and ``piece`` identify a piece. By default documents and attention cost are limited only by what the tokens allow.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    documents, cost = documents or tokens, cost or tokens * tokens

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([row_col, "piece"], ignore_index=True)
        number, offset = best_fit(group["length"].to_numpy(), tokens, documents, cost)
        return group.assign(sequence_id=number * groups + group["_group"], offset=offset).drop(columns="_group")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(row_col, "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, row_col: str | None = None) -> DataFrame:
    """Place of every piece of ``docs`` in sequences of at most 1024 tokens.

    Where ids are null or repeat, ``row_col`` names a column of unique longs, which the result keeps.
    """
    return pack(stage_table(token_pieces(docs, tokenizer_path, row_col=row_col), "pieces"), row_col=row_col or "doc_id")


def sequence_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The packed sequences themselves: (sequence_id, ids), the token ids of all pieces on end."""
    pieces = token_pieces(docs, tokenizer_path, with_ids=True).withColumn("place", F.monotonically_increasing_id())
    pieces = stage_table(pieces, "token-pieces")
    packed = pack(pieces.drop("ids")).select("place", "sequence_id", "offset")
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    rows = packed.join(pieces.select("place", "ids"), "place").groupBy("sequence_id").agg(parts.alias("parts"))
    return rows.select("sequence_id", F.flatten("parts.ids").alias("ids"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed, with the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
