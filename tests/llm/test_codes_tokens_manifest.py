"""Vector codes, BPE ids and the Merkle tree against plain Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from posada.llm import bpe, codes, merkle


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


# Vector codes

VECTORS = "vec_id bigint, embedding array<float>, label int, row string, code string"


def nearest_entries(x: np.ndarray, entries: int, rounds: int) -> tuple[list, np.ndarray, np.ndarray]:
    """Codes, errors and codebooks when every part is compared with every entry in every round."""
    books = [x[:entries, part].copy() for part in range(x.shape[1])]
    for number in range(rounds + 1):
        distance = [((x[:, part, None] - book) ** 2).sum(axis=2) for part, book in enumerate(books)]
        chosen = [d.argmin(axis=1) for d in distance]
        if number < rounds:
            for part, book in enumerate(books):
                for entry in set(chosen[part].tolist()):
                    members = x[chosen[part] == entry, part]
                    book[entry] = members.sum(axis=0) // len(members)
    return [bytes(code) for code in np.array(chosen, dtype=np.uint8).T], sum(d.min(axis=1) for d in distance), np.array(books)


@pytest.mark.parametrize("scale", [1.0, 2.0 ** 14])
def test_codes_equal_those_of_a_full_search(spark, scale):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(900, 8)) * scale).astype(np.float32)
    vectors[100:130] = vectors[5]
    odd = [(1000, None, 1), (1001, [0.5] * 7 + [None], 1), (1002, [float("nan")] * 8, 1), (1003, [float("inf")] * 8, None), (1004, [], 2)]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame([(*row, "x", "y") for row in rows], VECTORS).repartition(3)
    found, codebooks = codes.compress_vectors(df, entries=70)
    want, error, books = nearest_entries(np.floor(vectors.astype(float) * 1024).astype(np.int64).reshape(900, 4, 2), 70, 4)
    got = {r["row"]["vec_id"]: (bytes(r["code"]), r["error"]) for r in found.collect()}
    assert got == {i: (code, int(e)) for i, (code, e) in enumerate(zip(want, error))}
    assert (codebooks == books).all()

    errors = {r["row"]["vec_id"]: r["error"] for r in codes.compress_vectors(df)[0].collect()}
    report = codes.code_report(df).collect()
    assert {r["vec_id"]: r["error"] for r in report} == errors
    for row in report:
        assert row["label_error"] == sum(e for i, e in errors.items() if i % 3 == row["vec_id"] % 3)


def test_no_usable_vector_gives_no_codes(spark):
    empty = spark.createDataFrame([(1, None, 1, "x", "y")], VECTORS)
    assert codes.code_report(empty).collect() == [] and codes.code_report(empty.limit(0)).collect() == []


def test_bounds_skip_groups_that_cannot_hold_the_nearest_entry():
    rng = np.random.default_rng(5)
    centres = rng.integers(-5000, 5000, size=(64, 4))
    x = centres[rng.integers(0, 64, 500)] + rng.integers(-5, 6, size=(500, 4))
    low, stamp = np.zeros((500, 4), dtype=np.float16), np.zeros((500, 4), dtype=np.uint8)
    code, _ = codes.Codebook([centres]).assign(x, np.zeros(500, dtype=np.int64), low, stamp)
    again, _ = codes.Codebook([centres, centres + 3]).assign(x, code, low, stamp)
    assert (again == code).all() and (stamp == 0).mean() > 0.9


# BPE

@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_buffer(bpe.read_vocabulary())


def test_ids_equal_those_of_the_vocabulary_file(tokenizer):
    """Made-up strings of letters, marks, digits, symbols and special tokens in many scripts."""
    rng = random.Random(8)
    characters = "abcdefghijklmnopqrstuvwxyzABCΣΑςéüñßİ'’  \t\n\x1c\x85 .,-_#12²½̧́각日本語אبहি՘\U00010940<|>"
    texts = ["".join(rng.choices(characters, k=rng.randrange(40))) for _ in range(4000)]
    texts += ["", "a<|endoftext|>b <|startoftext|>", "Don't we'LL", "x" * 3000, "ab" * 500 + "é" * 500, "word " * 300_000]
    encode = bpe.load_bpe(bpe.read_vocabulary()).encode(texts)
    for text, ids, want in zip(texts, encode, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, dtype="<i4").tolist() == want.ids, text[:80]


def test_pairs_that_no_token_holds_are_cuts():
    encoder = bpe.load_bpe(bpe.read_vocabulary())
    assert encoder.joined[ord("t"), ord("h")] and not encoder.joined[ord("1"), ord("2")]


def test_encoding_report(spark, tokenizer):
    texts = [None, "", "One two  THREE", "one two three", "<|endoftext|>", "naïve café"]
    df = spark.createDataFrame([(i // 2, text, "x") for i, text in enumerate(texts)], "doc_id bigint, text string, token_ids string")
    want = []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i // 2, len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, bpe.encoding_report(df).collect())) == sorted(want)
    assert bpe.encoding_report(df.limit(0)).collect() == []
    assert bpe.encode_texts(df).first()["row"]["token_ids"] == "x"


# Merkle tree

def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    steps, own, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(own):
            first = place // 3 * 3
            steps[i].append(("".join(level[first:place]), "".join(level[place + 1:first + 3])))
        own = [place // 3 for place in own]
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], steps


def test_tree_equals_one_built_level_by_level(spark):
    """Sources of 1 to 100 rows, with nulls and repeated ids, in blocks of nine, so that trees span several blocks."""
    rows = [(None if source == "null" else source, i // 2 if source == "b" else i, digest(source, str(i)))
            for source, size in (("null", 4), ("a", 1), ("b", 100), ("é", 9), ("z", 10), ("Z", 28)) for i in range(size)]
    leaves = spark.createDataFrame(rows + [("b", None, digest("no id"))], "source string, doc_id bigint, digest string").repartition(5)
    groups = {}
    for row in leaves.collect():
        groups.setdefault(row["source"], []).append(row)
    order = sorted(groups, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: plain_tree([r["digest"] for r in sorted(groups[source], key=lambda r: (r[1] is not None, r[1] or 0, r[2]))])
             for source in order}
    root, tops = plain_tree([trees[source][0] for source in order])
    want = {}
    for source, top in zip(order, tops):
        members = sorted(groups[source], key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        want |= {row["digest"]: (trees[source][0], root, steps + top) for row, steps in zip(members, trees[source][1])}
    found = merkle.add_proofs(leaves, levels=2).collect()
    assert {r["row"]["digest"]: (r["subroot"], r["root"], [tuple(s) for s in r["steps"]]) for r in found} == want
    assert merkle.add_proofs(leaves.limit(0)).collect() == []


def test_only_unchanged_rows_are_verified(spark):
    rows = [(1, "s", "en", 3, "a\nb", "ab"), (2, "s", None, None, None, None), (3, None, "en", 1, "", None), (4, "s", "en", 1, "é", "é"),
            (4, "s", "en", 1, "é", "é")]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string, other string")
    found = sorted(merkle.audit_copies(df, "other").collect())
    assert [(r["doc_id"], r["verified"]) for r in found] == [(1, False), (2, True), (3, False), (4, True), (4, True)]
    assert found[0]["leaf"] == digest("1:1", "1:s", "2:en", "1:3", "3:a\nb")
    assert found[1]["leaf"] == digest("1:2", "1:s", "-", "-", "-")
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)
