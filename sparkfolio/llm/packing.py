"""Packing documents into training sequences with a controlled mixture of sources.

Documents are dealt into parts of bounded size, and each part keeps one queue per
source.  Deficit round-robin fills one window of tokens after another: every source
earns its target share of the window and sends that many tokens; what it earned but
could not send, or sent beyond its share, is carried to the next window.  What a
part leaves over is carried to the next part as well, measured in bytes, which are
known before any text is tokenised.

Windows are cut into sequences of ``SEQUENCE`` tokens.  A part's last tokens become
sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.session import checkpointed

SEQUENCE = 1024
#: Tokens of a window, in which sources reach their shares.
WINDOW = 64 * SEQUENCE
#: Bytes of text of a part, which one task packs.
PART_BYTES = 8 << 20
#: The id that ends each document.
END = 0
VOCABULARY = "byte_bpe_50k.json"

#: How byte-level BPE splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space so long that the pattern above would try too many ways to match it.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, source string, window long")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` file; it gives the same ids, several times faster."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    # Such files write bytes as printable characters: those that are printable stand for themselves.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text``.  White space before a word is one piece but for its last character, however long it is."""
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text):
        stop = space.end() - (space.end() < len(text))
        ids += encoding.encode(text[at : space.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[space.start() : stop])
        at = stop
    return ids + encoding.encode(text[at:], allowed_special="all")


def fill_windows(sizes: np.ndarray, shares: np.ndarray, credit: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Tokens that each source sends to each window, as an array of windows by sources.

    ``sizes`` are the queues' tokens, ``shares`` the targets (they sum to at most
    1) and ``credit`` the tokens owed to each source at the start.
    """
    left, credit, rows = sizes.astype(np.int64).copy(), credit.astype(float).copy(), []
    while left.any():
        credit += shares * window
        room = min(window, int(left.sum()))
        sent = np.zeros_like(left)
        while room:
            open_ = left > sent
            weight = np.where(open_, np.maximum(credit - sent, 0), 0)
            if not weight.sum():  # no queue with tokens has credit: they share the rest by target
                weight = np.where(open_, shares + 1e-12, 0)
            quota = np.minimum(np.maximum(weight / weight.sum() * room, 0).astype(np.int64), left - sent)
            if not quota.any():
                quota[np.argmax(weight)] = 1
            sent += quota
            room -= int(quota.sum())
        left -= sent
        credit -= sent
        rows.append(sent)
    return np.array(rows).reshape(-1, len(sizes))


def cut_sequences(tokens: int) -> np.ndarray:
    """Starts of the sequences into which ``tokens`` are cut, and the end."""
    full, rest = divmod(tokens, SEQUENCE)
    tail = [1 << bit for bit in range(SEQUENCE.bit_length() - 2, -1, -1) if rest >> bit & 1]
    return np.cumsum([0] + [SEQUENCE] * full + tail)


def pack_part(rows: pd.DataFrame, targets: pd.DataFrame, path: str) -> pd.DataFrame:
    """The pieces of one part: ``rows`` has part, doc_id, source and text; ``targets`` its sources' share and credit."""
    encoding = load_encoding(path)
    rows = rows.sort_values(["source", "doc_id"], na_position="last")
    ids = [np.array([*encode(encoding, t), END], "<u4") for t in rows["text"]]
    lengths = np.array([len(x) for x in ids], np.int64)
    names, first, queue = np.unique(rows["source"], return_index=True, return_inverse=True)
    targets = targets.set_index("source").loc[names]
    per_byte = lengths.sum() / max(1, rows["text"].str.encode("utf-8", "replace").str.len().sum() + len(rows))
    sent = fill_windows(np.bincount(queue, lengths), targets["share"].to_numpy(), targets["credit"].to_numpy() * per_byte)

    # The documents of a queue lie end to end, and a window takes the next stretch of each queue.
    ends = np.cumsum(lengths)
    begins = ends - lengths
    stretch = begins[first] + np.cumsum(sent, axis=0) - sent
    order = np.argwhere(sent > 0)
    packed = np.concatenate([[0], np.cumsum(sent[sent > 0])])
    sequences = cut_sequences(int(packed[-1]))
    part, out = int(rows["part"].iat[0]), []
    doc_ids, sources = rows["doc_id"].tolist(), rows["source"].tolist()
    for (window, source), at in zip(order, packed, strict=False):
        here, stop = stretch[window, source], stretch[window, source] + sent[window, source]
        doc = int(np.searchsorted(ends, here, "right"))
        sequence = int(np.searchsorted(sequences, at, "right")) - 1
        while here < stop:
            n = int(min(stop, ends[doc], here + sequences[sequence + 1] - at) - here)
            start = int(here - begins[doc])
            out.append((doc_ids[doc], start, n, zlib.crc32(ids[doc][start : start + n].tobytes()), int(lengths[doc]),
                        (part << 32) + sequence, int(at - sequences[sequence]), sources[doc], int(window)))
            here, at = here + n, at + n
            doc, sequence = doc + (here == ends[doc]), sequence + (at == sequences[sequence + 1])
    return pd.DataFrame(out, columns=[field.split()[0] for field in PIECES.split(", ")])


def pack_documents(docs: DataFrame, vocabulary: str | None = None, targets: dict[str, float] | None = None) -> DataFrame:
    """Every piece of every row of ``docs`` (doc_id, text, source), with the columns of ``PIECES``.

    ``targets`` maps sources to shares of the tokens; without it, sources keep the
    shares that they have in ``docs``.  All tokens are packed in any case: once a
    part's other queues are empty, the rest follows whatever its share.  NULL text
    is empty and leaves only the end token; a NULL source is a source of its own.
    ``vocabulary`` is the path of a ``tokenizers`` file, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["source"].cast("string"), F.lit("")).alias("source"),
                       F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text") + F.lit(1))).first()[0] or 0
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PART_BYTES + 1)
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))

    # Credit of a source: what earlier parts should have sent of it, less what they hold of it.
    held = checkpointed(docs.groupBy("part", "source").agg(F.sum(F.octet_length("text") + 1).alias("bytes")))
    before = lambda *keys: Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    so_far = held.groupBy("part").agg(F.sum("bytes").alias("all")).select(
        "part", F.coalesce(F.sum("all").over(before()), F.lit(0)).alias("all_before"))
    if targets is None:
        shares = held.groupBy("source").agg((F.sum("bytes") / F.lit(max(total, 1))).alias("share"))
    else:
        shares = spark.createDataFrame([(k, float(v)) for k, v in targets.items()], "source string, share double")
    credit = held.join(so_far, "part").join(shares, "source", "left").select(
        "part", "source", F.coalesce("share", F.lit(0.0)).alias("share"),
        (F.coalesce("share", F.lit(0.0)) * F.col("all_before")
         - F.coalesce(F.sum("bytes").over(before("source")), F.lit(0))).cast("double").alias("credit"))

    def pack(rows: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        return pack_part(rows, targets, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

    return docs.groupBy("part").cogroup(credit.groupBy("part")).applyInPandas(pack, PIECES)


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table in the proportions of its own sources."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
