"""Spelling variants, shards and token alignment against brute-force versions on texts made up for the tests."""

import hashlib
import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airsift.llm import alignment, sharding, spelling
from airsift.llm.tokens import tokenizer_file


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def _edited(rng, word):
    i, letter = rng.randrange(len(word) + 1), rng.choice("abé")
    return rng.choice([word[:i] + letter + word[i:], word[:i] + word[i + 1:], word[:i] + letter + word[i + 1:]])


def test_near_words_are_all_pairs_one_edit_apart(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(150)}
    words |= {_edited(rng, w) for w in list(words)}
    words = sorted(w for w in words if len(w) >= 6)
    got = {tuple(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a, b in itertools.permutations(words, 2) if _one_edit(a, b)} and len(got) > 100


def test_vocabularies_are_never_sent_whole_to_the_executors(spark):
    rows = [("modern",)] * 25 + [("moderm",)] * 5
    plan = spelling.spelling_variants(spark.createDataFrame(rows, "word string"))._jdf.queryExecution().executedPlan().toString()
    near = spelling.near_words(spark.createDataFrame(rows[-1:], "word string"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Join" in near and "Broadcast" not in plan + near


def test_variants_lead_to_the_most_frequent_form(spark):
    counts = {"modern": 125, "moderm": 25, "moderrm": 5, "modera": 25, "modorn": 4, "lonely": 9, "short": 99, "lonelé": 8}
    texts = [" ".join(f"{w.upper() if w.isascii() else w}," for _ in range(n)) for w, n in counts.items()]
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, "")], "doc_id long, text string") \
        .withColumn("word", F.lit("clash"))
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spelling.words_of(docs)).collect()}
    assert got == {"modern": (None, "modern", 125, 2, None), "moderm": ("modern", "modern", 25, 3, 125),
                   "modera": ("modern", "modern", 25, 2, 125), "moderrm": ("moderm", "modern", 5, 1, 25),
                   "lonely": (None, "lonely", 9, 1, None), "lonelé": (None, "lonelé", 8, 1, None)}
    assert spelling.spelling_variants(spelling.words_of(docs.limit(0))).count() == 0


@pytest.fixture(scope="module")
def sharded(spark):
    rows = [(i, None if i == 7 else "é" * (i % 5), "x") for i in range(4000)] + [(7, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    return sharding.shards(docs).cache()


def test_shards_number_their_rows_without_gaps(sharded):
    slots = defaultdict(list)
    for r in sharded.collect():
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(190 < len(s) < 310 for s in slots.values())
    sizes = {r.doc_id: (r["size"], r.text_crc32) for r in sharded.filter("doc_id IN (0, 6)").collect()}
    assert sizes == {0: (1, 0), 6: (3, zlib.crc32("é".encode()))}
    assert {(r["size"], r.text_crc32 == 0) for r in sharded.filter("doc_id = 7").collect()} == {(1, True), (6, False)}


def test_one_more_shard_only_takes_rows_into_itself(sharded):
    moved = sharded.filter("shard <> grown_shard")
    assert moved.filter("grown_shard <> 16").isEmpty() and 150 < moved.count() < 330


def test_a_heavier_shard_leaves_other_regions_their_rows(spark):
    tree = {"a": {"a1": {0: 1.0, 1: 1.0}, "a2": {2: 1.0}}, "b": {"b1": {3: 1.0, 4: 1.0}}}
    heavier = {**tree, "a": {"a1": {0: 1.0, 1: 3.0}, "a2": {2: 1.0}}}
    rows = spark.range(6000).select(sharding.shard_of(F.col("id"), tree).alias("old"),
                                    sharding.shard_of(F.col("id"), heavier).alias("new")).collect()
    # Rows leave region b, or move within a; none enters b or changes its place there.
    assert not [r for r in rows if r.new >= 3 and r.new != r.old]
    share = Counter(r.new for r in rows)
    assert abs(share[1] / 6000 - 3 / 7) < 0.04 and abs(share[3] / 6000 - 1 / 7) < 0.03


TEXTS = ["The quick brown fox", "don't  stop \n\tnow", " leading and trailing ", "naïve café — 12345 €", "word", None, "",
         "<|endoftext|> and <s> are text", "日本語のテキスト and words", "a▁b", "x" * 300, "The quick brown fox fox", "\x1c odd\x85",
         "one two　three", "tab\tand\nlines\n\nhere", " ", "UPPER lower MiXed 'quoted' it's"]


def _by_hand(text, a, b):
    """Groups of tokens between common ends, from the offsets of the whole text's tokens."""
    letters = alignment.byte_letters()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
    ids_b = b.encode(text) if text else []
    bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()
               for p in map(b.id_to_piece, ids_b)]
    if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return []
    ends_a, ends_b = (list(itertools.accumulate(map(len, t))) for t in (bytes_a, bytes_b))
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(([x for x, e in zip(ids_a[i:], ends_a[i:]) if e <= end], [x for x, e in zip(ids_b[j:], ends_b[j:]) if e <= end]))
        i, j = i + len(groups[-1][0]), j + len(groups[-1][1])
    return groups


def test_alignment_equals_common_ends_of_whole_texts(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    groups = [_by_hand(t, a, b) for t in TEXTS]
    links = [[(x, y) for xs, ys in g for x in xs for y in ys] for g in groups]
    counts = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    expected = {i: (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(found),
                    sum(counts[p] == most[p[0]] for p in found), sum(counts[p] for p in found),
                    hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
                                   .encode()).hexdigest() if g else "")
                for i, (g, found) in enumerate(zip(groups, links))}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pair int")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *paths).collect()}
    assert got == expected and sum(e[0] > 0 for e in expected.values()) > 10
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0
