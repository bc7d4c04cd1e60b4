"""SentencePiece encoding of texts of any length, and exact decoding.

A merge tokenizer leaves a text as the one row of pieces in which every piece
stands by itself and no two neighbours would have been merged. That makes
encoding a best-path problem: a pair of neighbours scores 0 when the merge rules
leave it apart and minus infinity otherwise. Very long texts are therefore
encoded in parallel by a max-plus scan. Each chunk gives a sparse matrix: which
pieces over its first border can lead to which pieces over its last one. Their
product fixes the piece over every border, and then each chunk is encoded on its
own between its borders.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from vitalis.llm.common import read_documents, slices

# No piece has a space behind another character, so a piece always ends here.
MEET = re.compile(r"(?<=[^ ])(?= )")
# A way over a border: where the last piece that starts before it begins and ends, from the border.
Way = tuple[int, int]
START: Way = (0, 0)


class Pieces:
    """A merge model that keeps its input as it is, used without its own leading space."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules, kinds = spec.normalizer_spec, sentencepiece_model_pb2
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not spec.trainer_spec.byte_fallback:
            raise ValueError("the model changes its input; it can't be decoded exactly")
        if spec.trainer_spec.model_type != kinds.TrainerSpec.BPE:
            raise ValueError("only models of the BPE type are supported")
        self.prefix = " " if rules.add_dummy_prefix else ""
        rules.add_dummy_prefix = False
        texts = [p.piece.replace("\u2581", " ") for p in spec.pieces if p.type == kinds.ModelProto.SentencePiece.NORMAL]
        if any(MEET.search(x) for x in texts):
            raise ValueError("a piece has a space inside; texts can't be cut at words")
        self.longest = max(map(len, texts))
        self.known = set(texts)
        self.processor = SentencePieceProcessor(model_proto=spec.SerializeToString())
        # The caches don't refer to this object, so it is freed as soon as nobody uses it.
        self.ids = ids = lru_cache(100_000)(self.processor.encode)
        self.apart = lru_cache(100_000)(lambda a, b: ids(a + b) == ids(a) + ids(b))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)[len(self.prefix) :]

    def next_pieces(self, text: str, at: int) -> Iterator[int]:
        """Ends of the pieces that can start here; a character without a piece is one by itself."""
        yield at + 1
        for end in range(at + 2, min(at + self.longest, len(text)) + 1):
            if text[at:end] in self.known and len(self.ids(text[at:end])) == 1:
                yield end

    def ways(self, text: str, first: Way, border: int) -> set[Way]:
        """The pieces over ``border`` that can follow ``first``, a piece given by its begin and end in the text."""
        found, seen, todo = set(), {first}, [first]
        while todo:
            begin, end = todo.pop()
            if end >= border:
                found.add((begin, end))
                continue
            for far in self.next_pieces(text, end):
                way = (end, far)
                if way not in seen and (begin == end or self.apart(text[begin:end], text[end:far])):
                    seen.add(way)
                    todo.append(way)
        return found

    def transfer(self, text: str, enter: int, leave: int) -> list[tuple[Way, Way]]:
        """Pairs of pieces over the borders at ``enter`` and ``leave`` that one row of pieces can have.

        All ways meet where a word ends. So only the stretches before the first
        such place and behind the last one are searched, if there is any.
        """
        firsts = [(0, 0)] if enter == 0 else [
            (begin, end) for begin in range(max(0, enter - self.longest), enter)
            for end in self.next_pieces(text, begin) if end >= enter
        ]
        meets = [m.start() for m in MEET.finditer(text, enter + self.longest, leave)]
        shift = lambda ways, border: [(a - border, b - border) for a, b in ways]
        if not meets:
            return [(x, y) for f in firsts for x in shift([f], enter) for y in shift(self.ways(text, f, leave), leave)]
        lasts = shift(self.ways(text, (meets[-1], meets[-1]), leave), leave)
        # A way leads to the meeting place if one of its pieces ends just there.
        through = [f for f in firsts if any(end == meets[0] for _, end in self.ways(text[: meets[0]], f, meets[0]))]
        return [(x, y) for x in shift(through, enter) for y in lasts]


@lru_cache(maxsize=1)
def shared_pieces(model: bytes) -> Pieces:
    """One instance for all tasks of a worker process."""
    return Pieces(model)


def border_pieces(transfers: list[list[tuple[Way, Way]]]) -> list[int]:
    """How far the piece over each border reaches beyond it: the one path through all matrices."""
    reached, back = {START}, []
    for transfer in transfers:
        back.append({leave: enter for enter, leave in transfer if enter in reached})
        reached = set(back[-1])
    way = next(w for w in reached if w[1] == 0)  # the text ends with a piece
    reach = [way[1]]
    for step in reversed(back):
        way = step[way]
        reach.append(way[1])
    return reach[::-1]


def encode_documents(docs: DataFrame, model: bytes, chunk: int = 1 << 16) -> DataFrame:
    """doc_id, ids, n_tokens and exact of every row.

    exact tells that decoding the ids gives the text back. A null text counts
    as empty, with no ids. Other columns are not read.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(model)
    reach, prefix = shared_pieces(model).longest, shared_pieces(model).prefix
    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared_pieces(held.value)
        for batch in chain.from_iterable(map(slices, batches)):
            ids = own.encode([own.prefix + t if t else "" for t in batch["text"]])
            exact = [own.decode(i) == t for i, t in zip(ids, batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "n_tokens": list(map(len, ids)), "exact": exact})

    short = rows.where(F.char_length("text") <= chunk).select("doc_id", "text").mapInPandas(
        encode, f"doc_id {doc_kind}, ids array<int>, n_tokens long, exact boolean")

    # Long texts: chunks, with what pieces may reach beyond them on either side.
    long = rows.where(F.char_length("text") > chunk)
    whole = F.concat(F.lit(prefix), F.translate("text", "\u2581", " "))
    begin = F.greatest(F.col("at") * chunk - reach, F.lit(0))
    chunks = long.dropDuplicates(["key"]).select(
        "key", whole.alias("text"), F.char_length(whole).alias("size"),
        F.explode(F.sequence(F.lit(0), F.floor((F.char_length(whole) - 1) / chunk))).alias("at"),
    ).select(
        "key", "at", F.substring("text", begin + 1, F.lit(chunk + 2 * reach)).alias("text"),
        (F.col("at") * chunk - begin).alias("enter"),
        (F.least((F.col("at") + 1) * chunk, F.col("size")) - begin).alias("leave"),
    )

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared_pieces(held.value)
        for batch in batches:
            found = [own.transfer(t, a, b) for t, a, b in zip(batch["text"], batch["enter"], batch["leave"])]
            yield pd.DataFrame({"key": batch["key"], "at": batch["at"], "ways": [
                np.array(x, dtype=np.int32).ravel() for x in found]})

    def cross(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        reached = border_pieces([[((a, b), (c, d)) for a, b, c, d in w.reshape(-1, 4).tolist()] for w in rows["ways"]])
        return pd.DataFrame({"key": rows["key"], "at": rows["at"], "skip": reached[:-1], "more": reached[1:]})

    def encode_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared_pieces(held.value)
        for batch in batches:
            ids = own.encode([r.text[r.enter + r.skip : r.leave + r.more] for r in batch.itertuples()])
            yield pd.DataFrame({"key": batch["key"], "at": batch["at"], "ids": ids})

    @F.pandas_udf("string")
    def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared_pieces(held.value)
        for part in ids:
            yield part.map(lambda x: own.decode(x.tolist()))

    borders = chunks.mapInPandas(matrices, "key long, at long, ways array<int>").groupBy("key").applyInPandas(
        cross, "key long, at long, skip int, more int")
    ids = chunks.join(borders, ["key", "at"]).mapInPandas(encode_chunks, "key long, at long, ids array<int>")
    joined = ids.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("parts")).select(
        "key", F.flatten("parts.ids").alias("ids"))
    return short.union(long.join(joined, "key").select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), (decoded("ids") == F.col("text")).alias("exact")))


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, or piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents."""
    return encode_documents(read_documents(spark, data_dir), read_model())


def encode_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of the documents."""
    return encode_documents(docs, read_model())
