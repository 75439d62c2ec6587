"""Packing documents into as few training sequences of fixed length as possible.

Documents are packed by their token counts alone. There are no more distinct
lengths than a sequence has tokens, so the plan is made over the histogram of
lengths: best-fit decreasing, placing all pieces of one length at once. The
plan is small however many documents there are. Each document then takes the
slot that the plan gives to its length and its rank among pieces of that length.
"""

from __future__ import annotations

import json
import zlib
from bisect import insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skillgrid.llm.common import stored

END_OF_DOCUMENT = 0
#: Parts that pieces of one length are ranked in.
RANK_PARTS = 4096
#: How byte-level BPE vocabularies split a text before merging.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def token_encoder(path: str):
    """A function from a text to its token ids, for a byte-level BPE tokenizer file.

    If the file's merges come in the order of their ids, as is usual, the ids
    alone say what to merge first, and the same ids come several times faster
    from an encoder over ranks. Texts that spell out a special token, which is
    one id then, go to the tokenizer itself.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    tokenizer = cache(lambda: Tokenizer.from_file(path))
    exact = lambda text: tokenizer().encode(text, add_special_tokens=False).ids
    vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    splitter = spec.get("pre_tokenizer") or {}
    plain = (splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space")
             and splitter.get("use_regex", True) and not spec.get("normalizer"))
    if plain and merged == sorted(merged):
        special = [t["content"] for t in spec.get("added_tokens", [])]
        to_byte = _byte_of_character()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        ordinary = tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda text: exact(text) if any(t in text for t in special) else ordinary(text)
    return exact


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, keep_ids: bool = False) -> DataFrame:
    """The token pieces of each row of `docs` (doc_id, text, ...).

    A text's ids, then one END_OF_DOCUMENT, form one piece. Longer ones are
    cut so that only the first piece is shorter than `max_tokens`. A null text
    counts as empty. Returns doc_id, piece, start, length and ids_crc32 (of the
    ids as little-endian unsigned 32-bit numbers), and with `keep_ids` the ids.
    `tokenizer` is a file that every executor can open.
    """
    def rows(encode, doc_id, text: str | None) -> Iterator[tuple]:
        ids = np.array([*encode(text or ""), END_OF_DOCUMENT], dtype="<u4")
        first = len(ids) % max_tokens or max_tokens
        for piece, (start, stop) in enumerate(zip([0, *range(first, len(ids), max_tokens)],
                                                  range(first, len(ids) + 1, max_tokens))):
            part = ids[start:stop]
            row = (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()))
            yield (*row, part.astype("int32")) if keep_ids else row

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    schema += ", ids array<int>" if keep_ids else ""
    names = [field.split()[0] for field in schema.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_encoder(tokenizer)
        for batch in batches:
            found = [row for doc_id, text in zip(batch["doc_id"], batch["text"])
                     for row in rows(encode, None if pd.isna(doc_id) else int(doc_id), text)]
            frame = pd.DataFrame(found, columns=names)
            yield frame.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInPandas(cut, schema)


def plan_packing(counts: dict[int, int], max_tokens: int) -> pd.DataFrame:
    """Slots for `counts[length]` pieces of each length, by best-fit decreasing.

    Sequences with equal room are kept as ranges of ids, and all pieces of one
    length that fill such a range are one row: pieces with rank from
    `first_rank` on go, `each` per sequence, into the sequences from
    `first_sequence` on, at `offset`.
    """
    open_ranges: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, number of sequences)
    rooms: list[int] = []
    rows = []
    sequences = 0

    def put_back(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_ranges:
                open_ranges[room] = []
                insort(rooms, room)
            open_ranges[room].append((first, n))

    for length in sorted((k for k, n in counts.items() if n), reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = next((r for r in rooms if r >= length), None)
            if room is None:
                room, first, n = max_tokens, sequences, -(-left // (max_tokens // length))
                sequences += n
            else:
                first, n = open_ranges[room].pop()
                if not open_ranges[room]:
                    del open_ranges[room]
                    rooms.remove(room)
            each = min(room // length, left)
            full = min(n, left // each)
            rows.append((length, rank, each, first, max_tokens - room))
            put_back(room - each * length, first, full)
            put_back(room, first + full, n - full)
            rank, left = rank + each * full, left - each * full
    return pd.DataFrame(rows, columns=["length", "first_rank", "each", "first_sequence", "offset"], dtype="int64")


def _ranked(pieces: DataFrame) -> DataFrame:
    """`pieces` with their rank, from 0, among pieces of their length.

    Ranks run over RANK_PARTS parts of a length and then inside each part, so
    a length that many pieces share is not ranked in one task.
    """
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_PARTS)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parted.groupBy("length", "part").count()
              .select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return parted.join(starts, ["length", "part"]).withColumn(
        "rank", F.col("before") + F.row_number().over(inside) - 1).drop("part", "before")


def pack(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, keep_ids: bool = False) -> DataFrame:
    """The pieces of `docs` (see `token_pieces`) with sequence_id and offset, their place in a sequence.

    Sequences have at most `max_tokens` tokens and no gaps. Repeated rows are
    packed as documents of their own.
    """
    pieces = stored(token_pieces(docs, tokenizer, max_tokens, keep_ids))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_packing(counts, max_tokens).sort_values(["length", "first_rank"])
    lengths, first_ranks, each, first_sequence, offset = (plan[c].to_numpy() for c in plan.columns)
    # The plan's rows in one ascending row of numbers: lengths one after the other, each as long as its ranks.
    before = dict(zip(sorted(counts), np.cumsum([0, *[counts[k] for k in sorted(counts)]]).tolist()))
    starts = np.array([before[k] for k in lengths], dtype="int64") + first_ranks

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, length.map(before).to_numpy("int64") + rank.to_numpy(), side="right") - 1
        nth, place = np.divmod(rank.to_numpy() - first_ranks[at], each[at])
        return pd.DataFrame({"sequence_id": first_sequence[at] + nth, "offset": offset[at] + place * length.to_numpy()})

    return _ranked(pieces).withColumn("slot", slot("length", "rank")).select(*pieces.columns, "slot.*")


def training_sequences(docs: DataFrame, tokenizer: str, max_tokens: int = 2048) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids, and doc_ids and offsets of the pieces in them."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pack(docs, tokenizer, max_tokens, keep_ids=True).groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"))
