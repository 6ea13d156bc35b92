"""Removing passages of 200 bytes or more that occur more than once in a corpus, to the byte.

Prefix-free parsing keeps the corpus out of the sort. A rolling hash picks trigger places by
content alone: in every 200-byte window the 64-byte string with the smallest hash. Windows that
share a trigger form a phrase, and equal passages are parsed into equal phrases wherever they
stand. The sorted parse, which holds two hashes per phrase, shows the phrases that occur more than
once. Only where a passage begins or ends do phrases share a trigger and differ in the rest. The
text of those few enters a dictionary whose 200-byte suffix prefixes are sorted by their hashes, so
that equal neighbours are the remaining repeats. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.arrow_groups import whole_groups
from ledgerloom.llm.text_arrays import mix, slices, text_bytes
from ledgerloom.session import stage_table

LENGTH = 200
TRIGGER = 64
#: Triggers that a window can choose from.
CHOICES = LENGTH - TRIGGER + 1
SLICE = 1 << 20
_PLACE_BITS = np.uint64(28)
_PLACE = np.uint64((1 << 28) - 1)
_BYTE_HASH = mix((np.arange(256) + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two strings on end from their hashes."""
    out = left * np.uint64(0xD1342543DE82EF95)
    out += right
    out ^= out >> np.uint64(29)
    return out


def gram_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 64 and of the 200 bytes from each place on, for ``data`` of 200 bytes or more."""
    gram, size, kept = _BYTE_HASH[data], 1, {}
    while size < 128:
        gram = _join(gram[:-size], gram[size:])
        size *= 2
        if size in (8, TRIGGER):
            kept[size] = gram
    n = len(data) - LENGTH + 1
    whole = _join(_join(gram[:n], kept[64][128 : 128 + n]), kept[8][192 : 192 + n])
    return kept[TRIGGER], whole


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    n, size = len(values) - width + 1, 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


def _windows(at: np.ndarray, n: int) -> np.ndarray:
    """Places below ``n`` from which 200 bytes lie in one text."""
    inside = np.ones(n, bool)
    for end in at[1:]:
        inside[max(0, end - LENGTH + 1) : end] = False
    return np.flatnonzero(inside)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of each text: trigger hash, content hash, first window and number of windows."""
    for part in slices(batches, "text", SLICE):
        data, at = text_bytes(part["text"])
        if len(data) < LENGTH:
            continue
        gram, whole = gram_hashes(data)
        gram = mix(gram)
        place = np.arange(len(gram), dtype=np.uint64)
        chosen = _smallest((gram >> _PLACE_BITS << _PLACE_BITS) | place, CHOICES) & _PLACE
        window = _windows(at, len(whole))
        if not len(window):
            continue
        trigger = chosen[window].astype(np.int64)
        fresh = np.r_[True, (trigger[1:] != trigger[:-1]) | (np.diff(window) != 1)]
        first = np.flatnonzero(fresh)
        count = np.diff(np.r_[first, len(window)])
        a, q = window[first], trigger[first]
        content = mix(_join(whole[a], whole[a + count - 1]) + count.astype(np.uint64) + ((q - a) << 10).astype(np.uint64))
        row = np.searchsorted(at, a, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(gram[q].view(np.int64)),
                pa.array(content.view(np.int64)),
                part["id"].take(pa.array(row)),
                pa.array((a - at[row]).astype(np.int32)),
                pa.array(count.astype(np.int32)),
            ],
            ["trigger", "content", "id", "start", "windows"],
        )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases that repeat as a whole, and those to compare window by window; sorted by trigger and content.

    A phrase needs comparing where a neighbour has the same trigger and other content. Of equal
    phrases the first and the last stand for all. Only one row is held between batches.
    """
    held: pa.Table | None = None
    before: tuple[int, int] | None = None

    def judged(table: pa.Table, after: bool) -> Iterator[pa.RecordBatch]:
        nonlocal before
        keys = np.stack([table["trigger"].to_numpy(), table["content"].to_numpy()])
        same = keys[:, 1:] == keys[:, :-1]
        first = (False, False) if before is None else (before[0] == keys[0, 0], before[1] == keys[1, 0])
        trigger = np.r_[first[0], same[0], False]
        equal = trigger & np.r_[first[1], same[1], False]
        differs = trigger & ~equal
        n = table.num_rows - after  # the last row waits for its neighbour
        whole, compare = (equal[:-1] | equal[1:])[:n], (differs[:-1] | differs[1:])[:n]
        if n:
            before = tuple(keys[:, n - 1])
        out = table.slice(0, n).select(["trigger", "id", "start", "windows"])
        out = out.append_column("whole", pa.array(whole)).append_column("compare", pa.array(compare))
        yield from out.filter(pa.array(whole | compare)).to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        yield from judged(table, after=True)
        held = table.slice(table.num_rows - 1)
    if held is not None:
        yield from judged(held, after=False)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of the phrases in question, cut from whole documents."""
    for batch in batches:
        rows = []
        for doc_id, text, phrases in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["phrases"].to_pylist()):
            rows += [(p["trigger"], doc_id, p["start"], text[p["start"] : p["start"] + p["windows"] + LENGTH - 1]) for p in phrases]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["trigger", "id", "start", "passage"])


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of the passages that another passage with the same trigger repeats."""
    for table in whole_groups(batches, ["trigger"]):
        data, at = text_bytes(table["passage"])
        _, whole = gram_hashes(data)
        window = _windows(at, len(whole))
        row = np.searchsorted(at, window, "right") - 1
        key = mix(whole[window] ^ mix(table["trigger"].to_numpy().view(np.uint64))[row])
        order = np.argsort(key)
        equal = key[order[1:]] == key[order[:-1]]
        repeated = np.zeros(len(key), bool)
        repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
        window, row = window[repeated], row[repeated]
        if not len(window):
            continue
        first = np.flatnonzero(np.r_[True, np.diff(window) != 1])
        last = np.r_[first[1:], len(window)] - 1
        start = window[first] - at[row[first]] + table["start"].to_numpy()[row[first]]
        stop = start + window[last] - window[first] + LENGTH
        yield pa.RecordBatch.from_arrays(
            [table["id"].combine_chunks().take(pa.array(row[first])), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
            ["id", "start", "stop"],
        )


def _merged(ranges: list[dict], text: bytes, whole_characters: bool) -> list[tuple[int, int]]:
    spans: list[list[int]] = []
    for start, stop in sorted((r["start"], r["stop"]) for r in ranges or ()):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(stop, spans[-1][1])
        else:
            spans.append([start, stop])
    if whole_characters:  # a character that is covered in part stays
        for span in spans:
            while span[0] < span[1] and text[span[0]] & 0xC0 == 0x80:
                span[0] += 1
            while span[1] > span[0] and span[1] < len(text) and text[span[1]] & 0xC0 == 0x80:
                span[1] -= 1
    return [(start, stop) for start, stop in spans if start < stop]


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """(id, n_bytes, spans, kept) for every row: its text as UTF-8 without repeated passages.

    A byte goes if any 200-byte string over it starts at another place too, in the same text or
    another. ``spans`` lists the removed byte ranges in order; ``kept`` holds the other bytes on end
    and is null for a null text. Texts below 200 bytes stay as they are. With ``whole_characters``
    a character that is covered only in part stays, so ``kept`` is valid UTF-8. Ids must be unique
    and not null; rows without an id are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    phrases = texts.mapInArrow(_parse, "trigger long, content long, id long, start int, windows int")
    phrases = phrases.repartition("trigger").sortWithinPartitions("trigger", "content")
    found = stage_table(phrases.mapInArrow(_repeats, "trigger long, id long, start int, windows int, whole boolean, compare boolean"), "phrases")

    in_question = found.where("compare").groupBy("id").agg(F.collect_list(F.struct("trigger", "start", "windows")).alias("phrases"))
    passages = texts.join(in_question, "id").select("id", "text", "phrases").mapInArrow(_passages, "trigger long, id long, start int, passage binary")
    shared = passages.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(_shared_windows, "id long, start int, stop int")
    whole = found.where("whole").select("id", "start", (F.col("start") + F.col("windows") + (LENGTH - 1)).alias("stop"))
    ranges = whole.unionByName(shared).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, own in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["ranges"].to_pylist()):
                spans.append(_merged(own, text, whole_characters) if own else [])
                sizes.append(len(text or b""))
                edges = [0, *(x for span in spans[-1] for x in span), sizes[-1]]
                kept.append(text and b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            spans = pa.array([[{"start": a, "stop": b} for a, b in own] for own in spans], kind)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    done = texts.join(ranges, "id", "left").select("id", "text", "ranges")
    done = done.mapInArrow(cut, "id long, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary")
    return done.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document, and a digest of what is left."""
    cut = cut_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kept = F.coalesce("kept", F.lit(b""))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length(kept)).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )


def documents_without_repeats(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; every row stays, and ``n_chars`` is brought up to date.

    ``id_col`` must be unique and not null.
    """
    cut = cut_repeated_passages(docs, id_col, whole_characters=True).select(F.col(id_col).alias("id"), F.decode("kept", "UTF-8").alias("cut"))
    rows = docs.select(F.col(id_col).alias("key"), F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    changed = {"text": F.col("cut")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("cut").cast(docs.schema["n_chars"].dataType)
    out = rows.join(cut, F.col("key") == F.col("id"))
    return out.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])
