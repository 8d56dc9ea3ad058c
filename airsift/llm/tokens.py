"""Byte-pair encoding and decoding of whole texts with a published tokenizer file.

The encoder doesn't replay merges. An Aho-Corasick automaton finds the longest token at
each position it reaches; tokens are taken left to right and checked against the one
before: two neighbours are compatible if no merge would ever have crossed their border.
A token without a compatible predecessor gives way to the next shorter one, and a position
without any is never tried again, so the work is linear in the word and the result is
exactly that of merging by rank.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.llm.remembered import Remembered

# Marks a word's end; no byte is written as this character.
END = "\n"
SUFFIX = "</w>"


def byte_letters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


# Documents held in a task at a time, beside the batch that Spark sends.
ROWS = 500


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


class Encoder:
    """Encoder for one tokenizer file (its JSON text).

    Supported are files of the word-end kind: NFC, lower case, a splitting pattern whose
    matches are the words, byte letters, and ``</w>`` after each word's last letter.
    """

    def __init__(self, definition: str):
        import ahocorasick
        import regex

        spec = json.loads(definition)
        model = spec["model"]
        if model.get("end_of_word_suffix") != SUFFIX or spec.get("decoder") is not None:
            raise ValueError("only tokenizers with word ends and no decoder of their own are supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        marked = {name: name.removesuffix(SUFFIX) + END if name.endswith(SUFFIX) else name
                  for name in model["vocab"]}
        self.ids = {marked[name]: i for name, i in model["vocab"].items() if name not in self.special}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(marked[a], marked[b]): n for n, (a, b) in enumerate(pairs)}
        self.parts = {a + b: (a, b, n) for (a, b), n in self.rank.items()}
        self.letters = byte_letters()

        self.longest_size = max(map(len, self.ids))

        self.packed = {token: np.int32(i).tobytes() for token, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.words = regex.compile(pattern).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.edge = lru_cache(1 << 17)(self._edge)
        self.compatible = lru_cache(1 << 18)(self._compatible)
        self.shorter = lru_cache(1 << 16)(self._shorter)
        self.by_word = Remembered(self._encode_word)
        self.by_chunk = Remembered(self._encode_chunk)

    def forget(self) -> None:
        """Free what was remembered of the texts; the tables of the tokenizer stay."""
        for remembered in (self.by_word, self.by_chunk):
            remembered.clear()
        for remembered in (self.edge, self.compatible, self.shorter):
            remembered.cache_clear()

    def longest(self, rest: str) -> str | None:
        """The longest token that ``rest`` starts with."""
        path = rest[:self.automaton.longest_prefix(rest)]
        return path if path in self.ids else self.shorter(path)

    def _shorter(self, token: str) -> str | None:
        """The longest token that is a proper prefix of ``token``."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols that lay at one end of ``token`` while it was merged, each with the
        rank of the merge that took it up (infinite for the token itself)."""
        found, until = [(token, float("inf"))], 0
        while token in self.parts:
            token, until = self.parts[token][side], self.parts[token][2]
            found.append((token, until))
        return found

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between these neighbours alone.

        It doesn't if some symbol at the left token's end merges with one at the right
        token's start before either is taken up by its own side. At equal rank the pair
        further left goes first.
        """
        for a, a_until in self.edge(left, 1):
            for b, b_until in self.edge(right, 0):
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def word_tokens(self, word: str) -> list[str]:
        """Tokens of one word, given in byte letters with ``END`` after it."""
        if word in self.ids and self._whole(word):
            return [word]
        size = len(word)
        dead = [False] * (size + 1)
        dead[size - 1] = True  # the end mark is no token by itself
        taken: list[str] = []
        at, token = 0, self.longest(word[:self.longest_size])
        while True:
            while token is not None and (dead[at + len(token)]
                                         or taken and not self.compatible(taken[-1], token)):
                token = self.shorter(token)
            if token is not None:
                taken.append(token)
                at += len(token)
                if at == size:
                    return taken
                token = self.longest(word[at:at + self.longest_size])
            else:
                if not taken:
                    raise ValueError(f"no tokens spell {word!r}")
                dead[at] = True
                last = taken.pop()
                at -= len(last)
                token = self.shorter(last)

    def _whole(self, token: str) -> bool:
        """Whether merging a token's own letters gives back the token."""
        parts = self.parts.get(token)
        return parts is None or self.compatible(parts[0], parts[1]) is False

    def _encode_word(self, word: str) -> bytes:
        letters = self.letters
        spelled = word if word.isascii() and word.isprintable() else "".join([letters[b] for b in word.encode()])
        return b"".join([self.packed[token] for token in self.word_tokens(spelled + END)])

    def _encode_chunk(self, chunk: bytes) -> bytes:
        """Token ids of a text without ASCII white space."""
        text, found = chunk.decode(), []
        for n, part in enumerate(self.split_special(text) if "<|" in text else (text,)):
            if n % 2:
                found.append(np.int32(self.special[part]).tobytes())
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part)
            # A capital sigma is lowered alike wherever it stands.
            part = "".join(c.lower() for c in part) if "Σ" in part else part.lower()
            if part.isalpha():
                found.append(self.by_word[part])
            else:
                found += map(self.by_word.__getitem__, self.words(part))
        return b"".join(found)

    def encode(self, text: bytes) -> bytes:
        """Token ids of a UTF-8 text, as 32-bit integers end to end."""
        self.by_word.trim()
        self.by_chunk.trim()
        return b"".join(map(self.by_chunk.__getitem__, text.split()))


class Decoder:
    """Decoding table of a tokenizer file: the names of all tokens end to end, each followed
    by a space, and where each one starts."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        names = dict(spec["model"]["vocab"]) | {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            texts[i] = name.encode() + b" "
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        self.names = np.frombuffer(b"".join(texts), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' names joined by one space, in UTF-8."""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self.names[shift + np.arange(len(shift))].tobytes()[:-1]


_made: dict[tuple, Encoder | Decoder] = {}


def _once(kind: type, definition: str) -> Encoder | Decoder:
    """One encoder or decoder per Python worker and tokenizer file."""
    key = kind.__name__, hash(definition)
    if key not in _made:
        _made[key] = kind(definition)
    return _made[key]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, token_ids``, one row per input row, from the whole text.

    ``tokenizer`` is the path of a tokenizer file on the driver's machine; its content (a
    few megabytes) travels to the tasks as a broadcast. Null and empty texts have no tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        import pyarrow as pa

        encoder = _once(Encoder, definition.value)
        try:
            for batch in _slices(batches):
                found = [encoder.encode(text or b"") for text in batch.column("text").to_pylist()]
                offsets = np.cumsum([0] + [len(ids) // 4 for ids in found]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "token_ids"])
        finally:
            encoder.forget()  # Spark keeps the worker for other tasks

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")) \
        .mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``tokens`` (``doc_id, token_ids``) with the column ``decoded``: token names joined by a space."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = tokens.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        import pyarrow as pa

        decoder = _once(Decoder, definition.value)
        for batch in _slices(batches):
            lists = batch.column("token_ids")
            ids, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            texts = [decoder.decode(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "token_ids", "decoded"])

    return tokens.select("doc_id", "token_ids").mapInArrow(
        run, "doc_id long, token_ids array<int>, decoded string")
