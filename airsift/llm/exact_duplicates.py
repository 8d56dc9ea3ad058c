"""Exact duplicates by Grace hashing over complete texts.

Texts are shuffled by digest, after each task has merged the copies it read, so a text
that fills a third of the table still arrives as a few rows. Each partition then goes
through a hash table that compares whole texts; what doesn't fit in memory is split over
spill files by further digest bits and handled file by file, as deep as needed.
"""

from __future__ import annotations

import hashlib
import marshal
import tempfile
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text that one task's table holds before the rest is spilled.
MEMORY_BYTES = 64 << 20
FILES = 16

_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def normalised(text: bytes | None) -> bytes:
    """The text with every run of white space (space, ``\\t``-``\\r``) turned into one space."""
    text = (text or b"").translate(_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def merged(rows: Iterable[tuple[bytes, bytes, int | None, int]], memory_bytes: int = MEMORY_BYTES,
           files: int = FILES, level: int = 0) -> Iterator[tuple[bytes, bytes, int | None, int]]:
    """One ``digest, text, smallest id, count`` per distinct text of such rows.

    The table is a dict keyed by the text itself: open addressing, with equal hashes told
    apart by comparing contents. Copies of a text in the table never spill, so each level
    settles at least one text and a text with countless copies needs no more room than one.
    """
    table: dict[bytes, list] = {}
    spilled, used = [], 0
    try:
        for digest, text, doc_id, count in rows:
            entry = table.get(text)
            if entry is not None:
                if entry[1] is None or doc_id is not None and doc_id < entry[1]:
                    entry[1] = doc_id
                entry[2] += count
            elif used <= memory_bytes or not used:
                table[text] = [digest, doc_id, count]
                used += len(text) + 200
            else:
                if not spilled:
                    spilled = [tempfile.TemporaryFile() for _ in range(files)]
                marshal.dump((digest, text, doc_id, count), spilled[digest[level % len(digest)] % files])
        for text, (digest, doc_id, count) in table.items():
            yield digest, text, doc_id, count
        table.clear()
        for file in spilled:
            yield from merged(_read(file), memory_bytes, files, level + 1)
    finally:
        for file in spilled:
            file.close()


def _read(file) -> Iterator[tuple]:
    file.seek(0)
    while True:
        try:
            yield marshal.load(file)
        except EOFError:
            return


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     memory_bytes: int = MEMORY_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.

    Texts are equal when they are identical after turning each run of white space into one
    space; a null text counts as empty. ``keep_id`` is the smallest id with that text,
    ``group_size`` the number of rows that have it, and ``text_sha256`` the lower-case hex
    digest of the text as compared. Rows repeated under one id share their decision. Rows
    without an id count in ``group_size``; they are kept only if no row of the group has an
    id, and ``keep_id`` is null then. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def combine(batches):
        for batch in batches:
            texts = [normalised(text) for text in batch.column("text").to_pylist()]
            ids = batch.column("doc_id").to_pylist()
            yield _batch(merged(((hashlib.sha256(t).digest(), t, i, 1) for t, i in zip(texts, ids)), 1 << 62))

    def settle(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for digest, _, doc_id, count in merged(rows, memory_bytes):
            out.append((digest, b"", doc_id, count))
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    def digests(batches):
        import pyarrow as pa

        for batch in batches:
            found = [hashlib.sha256(normalised(text)).digest() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())],
                                             ["doc_id", "digest"])

    columns = "digest binary, text binary, keep_id long, group_size long"
    groups = docs.mapInArrow(combine, columns).repartition("digest").mapInArrow(settle, columns).drop("text")
    members = docs.mapInArrow(digests, "doc_id long, digest binary")
    return members.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _batch(rows):
    import pyarrow as pa

    digest, text, doc_id, count = zip(*rows) if (rows := list(rows)) else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(digest, pa.binary()), pa.array(text, pa.binary()), pa.array(doc_id, pa.int64()),
         pa.array(count, pa.int64())], ["digest", "text", "keep_id", "group_size"])
