"""Aligning the tokens of two tokenizers by the bytes they cover.

Side A is a byte-level BPE (``tokenizers`` file), side B a sentencepiece BPE with byte fallback, which
itself puts a space before a text; A gets one too. Each token start is looked up on the other
side with ``pandas.merge_asof``, which finds the token that covers it. Both directions together are
all overlaps, and overlapping tokens with equal ends close a group.

Neither tokenizer merges across the space before a word, so a text is aligned word by word and each
distinct word of a task only once. Texts with runs of spaces, which are merged, go through whole.
"""

from __future__ import annotations

import gc
import hashlib
import os
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift import session

SPACE = "▁"
# Distinct words kept by a Python worker, and characters of text handled at a time.
WORDS_KEPT = 600_000
SLICE_CHARS = 2_000_000
# Largest table of pair counts that is copied to all executors; beyond it the join is shuffled.
BROADCAST_PAIRS = 3_000_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable Latin-1 characters
    stand for themselves, other bytes for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def _piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(SPACE, " ").encode()


def _places(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of several stretches of the given lengths."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Aligner:
    """Aligns texts and remembers words: counts, groups as text, and pairs of linked ids."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(letters[c] for c in n) if all(c in letters for c in n) else n.encode() for n in names]
        self.names_b = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [_piece_bytes(n) for n in self.names_b]
        self.size_a, self.size_b = (np.array([len(b) for b in t]) for t in (self.bytes_a, self.bytes_b))
        # Words can only be taken apart if no piece runs over the space before one.
        self.by_word = not any(SPACE in n.lstrip(SPACE) for n in self.names_b)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Per known text: tokens of A and B, groups and links; and all texts' linked pairs end to end.
        self.counts = np.zeros((0, 4), dtype=np.int64)
        self.pairs = np.zeros(0, dtype=np.int64)

    def _encode(self, texts: list[str]) -> tuple[list, list]:
        """Token ids of both sides, none where either doesn't give back a space and the text."""
        ids_a = [e.ids for e in self.a.encode_batch([" " + t for t in texts], add_special_tokens=False)]
        ids_b = self.b.encode(texts, num_threads=1)
        sides = ((ids_a, self.bytes_a), (ids_b, self.bytes_b))
        # One comparison of everything; texts are only looked at one by one if it fails.
        whole = (" " + " ".join(texts)).encode()
        if any(b"".join(map(table.__getitem__, chain.from_iterable(ids))) != whole for ids, table in sides):
            for n, text in enumerate(texts):
                if any(b"".join([table[i] for i in ids[n]]) != (" " + text).encode() for ids, table in sides):
                    ids_a[n] = ids_b[n] = []
        return ids_a, ids_b

    def _align(self, texts: list[str]) -> None:
        """Align texts that aren't known yet."""
        ids = self._encode(texts)
        a, b = self._tokens(ids[0], self.size_a), self._tokens(ids[1], self.size_b)
        b_under_a = pd.merge_asof(a, b, on="start", by="text", suffixes=("_a", "_b"))
        a_under_b = pd.merge_asof(b, a, on="start", by="text", suffixes=("_b", "_a"))
        overlaps = pd.concat([b_under_a, a_under_b], ignore_index=True)
        closing = np.unique(overlaps["end_a"][overlaps["end_a"] == overlaps["end_b"]].to_numpy())

        # The group of every token is the number of closed groups before it.
        group_a, group_b = (np.searchsorted(closing, t["end"].to_numpy()) for t in (a, b))
        n_a, n_b = (np.bincount(g, minlength=len(closing)) for g in (group_a, group_b))
        token_a, token_b = a["token"].to_numpy(), b["token"].to_numpy()
        times, starts = n_b[group_a], (np.cumsum(n_b) - n_b)[group_a]
        linked = np.repeat(token_a, times) * len(self.bytes_b) + token_b[np.repeat(starts, times) + _places(times)]

        text_of = np.zeros(len(closing), dtype=np.int64)
        text_of[group_a] = a["text"].to_numpy()
        counts = np.stack([np.bincount(text_of, weights, len(texts)) for weights in (n_a, n_b, None, n_a * n_b)], axis=1)
        names_a, names_b = list(map(str, token_a.tolist())), list(map(str, token_b.tolist()))
        written = [f"{names_a[i - 1]}|{names_b[j - 1]}" if n == m == 1 else
                   ",".join(names_a[i - n:i]) + "|" + ",".join(names_b[j - m:j])
                   for i, n, j, m in zip(np.cumsum(n_a).tolist(), n_a.tolist(), np.cumsum(n_b).tolist(), n_b.tolist())]
        first = len(self.known)
        self.known.update(zip(texts, range(first, first + len(texts))))
        last = np.cumsum(counts[:, 2]).astype(np.int64).tolist()
        self.groups += [";".join(written[i:j]) for i, j in zip([0, *last], last)]
        self.counts = np.concatenate([self.counts, counts.astype(np.int64)])
        self.pairs = np.concatenate([self.pairs, linked])

    @staticmethod
    def _tokens(ids: list[list[int]], sizes: np.ndarray) -> pd.DataFrame:
        """One row per token: the number of its text, its id, and start and end among all texts' bytes."""
        token = np.fromiter(chain.from_iterable(ids), dtype=np.int64)
        end = np.cumsum(sizes[token])
        text = np.repeat(np.arange(len(ids)), list(map(len, ids)))
        return pd.DataFrame({"text": text, "token": token, "start": end - sizes[token], "end": end})

    def align(self, texts: list[str | None]) -> pd.DataFrame:
        """Counts, digest of the groups and distinct pairs with their number of links, per text."""
        if len(self.known) > WORDS_KEPT:
            self.forget()
        parts = [[] if not t else t.split(" ") if self.by_word and "  " not in f" {t} " else [t] for t in texts]
        words = list(chain.from_iterable(parts))
        part = np.fromiter(map(self.known.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        unknown = np.flatnonzero(part < 0).tolist()
        if unknown:
            gc.disable()  # the many lists of token ids hold no cycles, and looking for some takes time
            try:
                self._align(list(dict.fromkeys(map(words.__getitem__, unknown))))
            finally:
                gc.enable()
            part[unknown] = [self.known[words[i]] for i in unknown]
        text = np.repeat(np.arange(len(texts)), list(map(len, parts)))
        # A part without tokens isn't given back exactly, and neither is its text.
        lost = np.zeros(len(texts), dtype=bool)
        lost[text[self.counts[part, 0] == 0]] = True
        part, text = part[~lost[text]], text[~lost[text]]
        counts = np.stack([np.bincount(text, self.counts[part, i], len(texts)) for i in range(4)], axis=1).astype(np.int64)

        links = self.counts[:, 3]
        times = links[part]
        pairs = self.pairs[np.repeat((np.cumsum(links) - links)[part], times) + _places(times)]
        found, times = np.unique(np.repeat(text, times) << 32 | pairs, return_counts=True)
        ends = np.searchsorted(found >> 32, np.arange(len(texts) + 1)).tolist()
        found, times = (found & 0xFFFFFFFF).astype(np.int32), times.astype(np.int32)

        written = list(map(self.groups.__getitem__, part.tolist()))
        at = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
        digests = [hashlib.sha256(";".join(written[i:j]).encode()).hexdigest() if i < j else "" for i, j in zip(at, at[1:])]
        out = pd.DataFrame(counts, columns=["n_a", "n_b", "n_groups", "n_links"])
        out["groups_sha256"] = digests
        out["pairs"] = [found[i:j] for i, j in zip(ends, ends[1:])]
        out["times"] = [times[i:j] for i, j in zip(ends, ends[1:])]
        return out


_aligners: dict[int, Aligner] = {}


def aligned(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times.

    ``pairs`` are the distinct id pairs linked in the document, as id of A times the size of B's
    vocabulary plus id of B, and ``times`` their numbers of links. Null and empty texts, and those that
    a tokenizer doesn't give back exactly, have no tokens. Paths are files on the driver's machine.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches):
        key = hash(files.value)
        aligner = _aligners.get(key) or _aligners.setdefault(key, Aligner(*files.value))
        try:
            for batch in batches:
                size = batch["text"].str.len().fillna(0).cumsum() // SLICE_CHARS
                for _, part in batch.groupby(size):
                    found = aligner.align([t if isinstance(t, str) else None for t in part["text"]])
                    found.insert(0, "doc_id", part["doc_id"].to_numpy())
                    yield found
        finally:
            aligner.forget()  # Spark keeps the worker for other tasks

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "pairs array<int>, times array<int>")


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str, **columns) -> DataFrame:
    """How the tokens of both sides match, per document and against the whole corpus.

    Besides the columns of ``aligned``, without its arrays: ``n_best``, the links whose pair is the
    most common one of its A token by the number of documents that hold it, and
    ``count_sum``, those numbers summed over all links. An empty table gives no rows.
    """
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path).get_piece_size()
    docs = session.saved(aligned(docs, byte_level_path, pieces_path, **columns), "aligned")
    counts = session.saved(docs.select(F.explode("pairs").alias("pair")).groupBy("pair")
                           .agg(F.count(F.lit(1)).alias("documents")), "pair-counts")
    side_a = F.floor(F.col("pair") / pieces).cast("int").alias("a")
    most = counts.groupBy(side_a).agg(F.max("documents").alias("most"))
    judged = counts.withColumn("a", side_a).join(most, "a") \
        .select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    if counts.count() <= BROADCAST_PAIRS:
        judged = F.broadcast(judged)
    links = docs.select("doc_id", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("doc_id", "p.*")
    sums = links.join(judged, F.col("pairs") == F.col("pair")).groupBy("doc_id").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("documents") * F.col("times")).alias("count_sum"))
    return docs.drop("pairs", "times").join(sums, "doc_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
