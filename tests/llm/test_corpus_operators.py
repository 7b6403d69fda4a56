"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from posada.llm import (chat, exact, languages, lines, mixing, neighbours, packing, quality, sharding, shingles, tokens,
                        toxicity)

SCHEMA = "doc_id bigint, text string, lang string, source string, slot int, row string, score double"
SEPARATOR = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("ash birch cedar elm fir hazel ivy larch maple oak pine rowan yew".split()) + str(rng.randrange(60))
                    for _ in range(n))


def odd_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, repeated lines, empty, null, very long and strange ones."""
    rng = random.Random(4)
    base = words(rng, 80)
    near = [" ".join("new" if i == k else w for i, w in enumerate(base.split())) for k in range(0, 80, 9)]
    line = words(rng, 12)
    return [None, "", " \n\t ", "one", "One", "a b c d", base, base, base.upper(), *near, words(rng, 3000),
            f"{line}\n{words(rng, 20)}", f"{line}\n{words(rng, 30)}\n{line}", f"{line}s\nshort", f"x{line}\n{line}y\n",
            "é" * 90 + "\n" + "è" + "é" * 89, "\x00\x01   <|endoftext|> #$% a*b", "z" * 5000, "again and again " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, ("en", "fr", None)[i % 3], ("a", "b")[i % 2], 1, "x", 0.5) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def shingle_set(text: str | None) -> frozenset:
    found = SEPARATOR.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def components(sets: dict) -> dict:
    """Smallest id reachable over pairs with a similarity of 0.75 or more, by comparing all pairs."""
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in sets}


def test_shards_are_gapless_and_grow_into_the_new_shard_only(docs, none):
    args = ("doc_id", "text", {0: 1.0, 1: 2.0, 2: 1.0}, {3: 1.0})
    rows = by_id(sharding.shard_records(docs, *args))
    slots = defaultdict(list)
    for i, text in enumerate(odd_texts()):
        row, data = rows[i * 3], (text or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (len(data) + 16, zlib.crc32(data), "key")
        assert row["grown_shard"] in (row["shard"], 3)
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_records(none, *args).count() == 0


def test_shards_follow_their_weights(spark):
    ids = spark.range(20_000)
    shares = dict(ids.groupBy(sharding.choose_shard(ids["id"], {0: 1.0, 1: 3.0}).alias("s")).count().collect())
    assert 0.73 < shares[1] / 20_000 < 0.77


def test_quality_counts_match_plain_python(docs, none):
    rows = by_id(quality.judge_documents(docs))
    for i, text in enumerate(odd_texts()):
        found = SEPARATOR.findall(text or "")
        places = defaultdict(list)
        for k in range(len(found) - 4):
            places[tuple(found[k:k + 5])].append(k)
        covered = {j for at in places.values() if len(at) > 1 for k in at for j in range(k, k + 5)}
        full = [line for line in (text or "").split("\n") if SEPARATOR.search(line)]
        row = rows[i * 3]
        assert tuple(row)[1:6] == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                   len(full) - len(set(full)), len(covered))
        assert row["base_failed"] == (len(found) < 10 or 100 * len(covered) > 20 * len(found))
        assert not (row["base_failed"] and row["kept"])
    assert quality.judge_documents(none).count() == 0
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_mixing_reaches_its_targets(spark, docs, none):
    rng = random.Random(1)
    rows = [(i, words(rng, 20), "en" if i % 4 else "de", "big" if i % 5 else "small", 0, "", 0.0) for i in range(4000)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA), tokens_wanted=0.5, flatten=0.7)
    sampled = [row for row in mixed.collect() if row["kept"]]
    share = Counter(row["source"] for row in sampled)["small"] / len(sampled)
    small, big = 0.2 ** 0.7, 0.8 ** 0.7
    assert abs(share - small / (small + big)) < 0.03
    assert abs(len(sampled) / 4000 - 0.5) < 0.03
    assert mixing.mixing_report(docs).count() == docs.count()
    assert mixing.mixing_report(none).count() == 0
    assert mixing.sample_to_targets(docs).columns == docs.columns


def test_mixing_to_given_weights(spark):
    """The cells' probabilities equal a plain fit; a corpus at its targets is kept whole."""
    rng = random.Random(2)
    rows = [(i, words(rng, 9), "en" if rng.random() < (0.7 if i % 5 else 0.3) else "de", "big" if i % 5 else None, 0, "", 0.0)
            for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    targets = {"source": {"big": 1, None: 1}, "lang": {"en": 3, "de": 2}, "topic": {"general": 1}}
    cells = Counter((row[3], row[2]) for row in rows)
    sums = {name: sum(n for cell, n in cells.items() if name in cell) for name in ("big", None, "en", "de")}
    share = {"big": 0.5, None: 0.5, "en": 0.6, "de": 0.4}
    total = min(sums[name] / share[name] for name in share)
    fitted = {cell: n * total / 3000 for cell, n in cells.items()}
    for _ in range(200):
        for place in (0, 1):
            held = Counter()
            for cell, n in fitted.items():
                held[cell[place]] += n
            fitted = {cell: min(cells[cell], n * total * share[cell[place]] / held[cell[place]]) for cell, n in fitted.items()}
    for row in mixing.mix_documents(df, targets=targets).select("source", "lang", "probability").distinct().collect():
        assert abs(row["probability"] - fitted[row["source"], row["lang"]] / cells[row["source"], row["lang"]]) < 0.03
    own = {"source": {name: sums[name] for name in ("big", None)}, "lang": {name: sums[name] for name in ("en", "de")}}
    assert mixing.mix_documents(df, targets=own, flatten=1).where("NOT kept").count() <= 3
    assert {row["lang"] for row in mixing.mix_documents(df, targets={"lang": {"de": 1}}).where("kept").collect()} == {"de"}


def test_mixing_tells_which_targets_it_misses(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, 20), "en", "big" if i % 50 else "rare", 0, "", 0.0) for i in range(4000)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA), tokens_wanted=0.5, flatten=0.7)
    sampled = [row for row in mixed.collect() if row["kept"]]
    rare = [row for row in sampled if row["source"] == "rare"]
    assert len(rare) == 80 and abs(rare[0]["expected_source"] - len(rare) / len(sampled)) < 0.005
    assert rare[0]["expected_source"] < 0.8 * rare[0]["target_source"]
    assert all(abs(row["expected_lang"] - 1) < 1e-9 and abs(row["target_lang"] - 1) < 1e-9 for row in sampled)


def test_token_ids_equal_those_of_the_tokenizer_file():
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = tokens.load_encoding(tokens.read_vocabulary())
    for text in [t or "" for t in odd_texts()] + ["a<|endoftext|> b", "  a  b \n\n  ", "don't 12 ", "a b " * 300_000]:
        assert tokens.encode(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_token_once(docs, none):
    encoding = tokens.load_encoding(tokens.read_vocabulary())
    pieces = packing.pack_documents(docs).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for piece in pieces:
        texts[piece["doc_id"]].append(piece)
        sequences[piece["sequence_id"]].append(piece)
    for i, text in enumerate(odd_texts()):
        own = sorted(texts[i * 3], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["token_bytes"] for p in own), dtype="<u4").tolist()
        assert ids == [*tokens.encode(encoding, text or ""), 1]
        assert [p["start"] for p in own] == [0, *np.cumsum([p["length"] for p in own])[:-1]]
    for held in sequences.values():
        held.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in held] == [0, *np.cumsum([p["length"] for p in held])[:-1]]
        total = sum(p["length"] for p in held)
        assert total <= 2048 and total & (total - 1) == 0
    assert packing.packed_pieces(none).count() == 0


def test_packer_respects_all_three_limits():
    rng = random.Random(2)
    packer = packing.Packer(packing.Limits(tokens=100, segments=6, loss_tokens=50), n_open=4)
    sizes = [rng.choice([1, 5, 30, 90, 250]) for _ in range(300)]
    for key, size in enumerate(sizes):
        packer.add(packing.Piece(key, 0, size, np.arange(size, dtype="<u4"), loss_from=size // 2))
    packer.finish()
    seen = defaultdict(list)
    for held in packer.closed:
        assert sum(len(p.ids) for p in held) <= 100 and len(held) <= 6 and sum(p.loss(len(p.ids)) for p in held) <= 50
        for piece in held:
            seen[piece.key].extend(piece.ids.tolist())
    assert all(sorted(seen[key]) == list(range(size)) for key, size in enumerate(sizes))


def test_loss_limit_counts_answers_only(spark):
    # Made-up instructions: loss falls on the last tokens, on none, or, with null, on all.
    rows = [(i, "word " * (20 + i % 7), (15, 18, 1000, None, 12)[i % 5]) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, answer_from int").coalesce(1)
    limits = packing.Limits(tokens=128, segments=16, loss_tokens=32)
    first = {i: answer_from or 0 for i, _, answer_from in rows}
    tokens_in, loss_in = Counter(), Counter()
    for p in packing.pack_documents(df, limits=limits, loss_from="answer_from").collect():
        tokens_in[p["sequence_id"]] += p["length"]
        loss_in[p["sequence_id"]] += max(0, p["start"] + p["length"] - max(p["start"], first[p["doc_id"]]))
    assert max(loss_in.values()) <= 32 < max(tokens_in.values()) <= 128
    assert max(p["length"] for p in packing.pack_documents(df, limits=limits).collect()) <= 32


@pytest.mark.parametrize("options", [{}, {"chunk_bytes": 50}, {"chunk_bytes": 40, "fields": ((7, 3), (11, 5))}])
def test_equal_texts_are_grouped_even_if_fingerprints_collide(docs, none, options):
    rows = by_id(exact.group_equal_texts(docs, **options))
    same = defaultdict(list)
    for i, text in enumerate(odd_texts()):
        same[text or ""].append(i * 3)
    for text, ids in same.items():
        for i in ids:
            assert tuple(rows[i]) == (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    assert exact.group_equal_texts(none, **options).count() == 0


def test_fingerprints_combine():
    left, right = b"some bytes", b"and more of them"
    for prime, point in exact.FIELDS:
        whole = exact.polynomial(left + right, prime, point)
        parts = [exact.polynomial(x, prime, point) for x in (left, right)]
        assert whole == exact.combine(*parts, len(right), prime, point)


def test_links_match_all_pairs(docs, none):
    rows = by_id(neighbours.link_documents(docs))
    sets = {i * 3: shingle_set(text) for i, text in enumerate(odd_texts())}
    expected = components(sets)
    assert {i: (rows[i]["n_shingles"], rows[i]["component_id"]) for i in rows} == {i: (len(sets[i]), expected[i]) for i in sets}
    assert neighbours.link_documents(none).count() == 0
    assert neighbours.keep_one_of_each_group(docs).columns == docs.columns


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, "ash birch cedar elm fir hazel", "a")] * 50 + [(2, "ash birch cedar elm fir hazel", "a"), (3, "ivy", "b"),
                                                               (4, None, "b"), (4, None, "b"), (None, "oak", "b"), (None, "oak", "b")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4)
    kept = Counter(tuple(row) for row in neighbours.keep_one_of_each_group(df).collect())
    assert kept == Counter({row for row in rows if row[0] != 2})


def test_links_in_large_groups_of_edited_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "INDEX_SHINGLES", 2000)
    monkeypatch.setattr(neighbours, "MEMBERS_PER_TASK", 30)
    rng = random.Random(9)
    base, texts = words(rng, 70).split(), {}
    for i in range(150):
        copy = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 5])):
            copy[rng.randrange(70)] = f"edit{rng.randrange(500)}"
        texts[i + 1] = " ".join(copy)
    rows = by_id(neighbours.link_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")))
    assert {i: row["component_id"] for i, row in rows.items()} == components({i: shingle_set(t) for i, t in texts.items()})


def test_shingles_do_not_depend_on_how_texts_are_cut(monkeypatch):
    import pyarrow as pa
    texts = pa.array([t or "" for t in odd_texts()])
    whole = shingles.shingle_sets(texts)
    monkeypatch.setattr(shingles, "STEP", 64)
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(whole, shingles.shingle_sets(texts)))


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        following = [i]
        for j, y in enumerate(b, 1):
            following.append(min(row[j] + 1, following[-1] + 1, row[j - 1] + (x != y)))
        row = following
    return row[-1]


def test_band_gives_the_edit_distance():
    rng = random.Random(3)
    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randrange(8))) for _ in range(2))
        assert all(lines.within_edits(a, b, edits) == (distance(a, b) <= edits) for edits in range(4))


def test_repeated_lines_match_all_pairs(docs, none):
    rows = by_id(lines.line_report(docs))
    earlier = []
    for i, text in enumerate(odd_texts()):
        removed = []
        for k, line in enumerate((text or "").split("\n")):
            if len(line) >= lines.MIN_CHARS:
                if any(abs(len(o) - len(line)) <= 2 and (o == line or distance(o, line) <= 2) for o in earlier):
                    removed.append(k)
                earlier.append(line)
        left = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in removed)
        assert (rows[i * 3]["removed"], rows[i * 3]["clean"]) == (removed, left)
    assert lines.line_report(none).count() == 0
    assert lines.keep_new_lines(docs).columns == docs.columns


def test_variants_of_a_common_line(spark, monkeypatch):
    """Thousands of forms of one line: each is found, but the number of compared lines stays in proportion."""
    rng = random.Random(6)
    common = words(rng, 14)

    def edited(edits: int) -> str:
        chars = list(common)
        for place in rng.sample(range(len(chars)), edits):
            chars[place] = rng.choice("0123456789XYZ")
        return "".join(chars)

    forms = [edited(2), *(edited(rng.randrange(3)) for _ in range(150)), common, *(edited(rng.choice([1, 2, 4])) for _ in range(150))]
    df = spark.createDataFrame([(i, form, None, None, 1, "x", 0.5) for i, form in enumerate(forms)], SCHEMA)
    want = {i for i, form in enumerate(forms) if any(lines.within_edits(form, earlier, lines.EDITS) for earlier in forms[:i])}
    for held in (lines.HELD_LINES, 7):
        monkeypatch.setattr(lines, "HELD_LINES", held)
        assert {row["doc_id"] for row in lines.line_report(df).where("n_removed > 0").collect()} == want


def test_repeated_rows_are_grouped_in_proportion(spark):
    df = spark.range(20_000).selectExpr("CAST(1 AS BIGINT) AS doc_id", "'made up' AS text").repartition(4)
    found = exact.group_equal_texts(df).groupBy("keep_id", "group_size", "kept").count().collect()
    assert [tuple(row) for row in found] == [(1, 20_000, True, 20_000)]


def test_lines_of_repeated_rows_and_rows_without_id(spark):
    rng = random.Random(7)
    text = f"{words(rng, 12)}\n{words(rng, 12)}"
    rows = [(1, text)] * 400 + [(2, text + "s"), (None, text), (None, None)]
    found = lines.line_report(spark.createDataFrame(rows, "doc_id bigint, text string")).groupBy("doc_id", "n_removed").count().collect()
    assert {tuple(row) for row in found} == {(1, 0, 400), (2, 2, 1), (None, 0, 2)}


def test_documents_with_new_short_lines_survive_a_shared_footer(spark):
    footer = "This made-up footer stands below every one of the texts."
    texts = {1: f"first verse\n{footer}", 2: f"second verse\n\nits end\n{footer}", 3: f"first verse\n{footer}",
             4: f"---\n{footer}", 5: "first verse", 6: f"its end\nfirst verse\n{footer}", 7: f"first verse\n7\n{footer}"}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {row["doc_id"]: row["text"] for row in lines.keep_new_lines(df).collect()} == {
        1: texts[1], 2: "second verse\n\nits end", 5: "first verse", 7: "first verse\n7"}


@pytest.mark.parametrize("budget", [(2048, 512), (60, 25), (5, 5)])
def test_conversations_survive_formatting(spark, budget):
    # Made-up turns, some of which imitate the template's marks.
    texts = ["hello", r"\### </turn> ok", "<turn user>\n<\\turn", None, "", "long " * 60, "<", "</turn>\n"]
    roles = ["system", "user", "assistant", "user", "assistant", None, "odd>role\n", "assistant"]
    turns = [(conv, i, roles[(i + conv) % 8], texts[(i * 3 + conv) % 8]) for conv in range(-3, 9) for i in range(conv + 4)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {row["conv_id"]: tuple(row)[1:5] for row in chat.read_back(chat.format_conversations(df, *budget)).collect()}
    for conv in {t[0] for t in turns}:
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        assert got[conv] == (len(own), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.read_back(chat.format_conversations(df.where("false"))).count() == 0


def test_windows_keep_their_budget_and_repeat_the_system_turn(spark):
    # Made-up turns.
    rng = random.Random(8)
    turns = [(conv, i, "system" if i == 0 else ("user", "assistant")[i % 2], words(rng, 300 if conv == 2 and i == 0 else 9))
             for conv in (1, 2) for i in range(30)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    encoding = tokens.load_encoding(tokens.read_vocabulary())
    size = lambda said: sum(len(tokens.encode(encoding, chat.format_turn(role, text)[0])) for role, text in said)
    for conv in (1, 2):
        own = [(role, text) for c, _, role, text in turns if c == conv]
        windows = chat.format_conversations(df.where(f"conv_id = {conv}"), 400, 100).orderBy("window").collect()
        assert len(windows) > 2
        done = 0
        for window in windows:
            said, repeated = list(chat.read_turns(window["text"])), window["n_repeated"]
            # A system turn of more than half a window is not repeated.
            keeps_system = conv == 1 and done > 0
            assert said[repeated:] == own[done:done + len(said) - repeated]
            assert said[:keeps_system] == own[:keeps_system]
            history = said[keeps_system:repeated]
            assert history == own[done - len(history):done] and size(history) <= 100
            assert (conv, done) == (2, 0) or size(said) <= 400
            done += len(said) - repeated
        assert done == len(own)


def test_very_short_texts_fill_their_sequences(spark):
    df = spark.range(6000).selectExpr("id AS doc_id", "'ab' AS text").coalesce(1)
    lengths = Counter()
    for piece in packing.packed_pieces(df).collect():
        lengths[piece["sequence_id"]] += piece["length"]
    assert sum(n != 2048 for n in lengths.values()) <= 11 and all(n & (n - 1) == 0 for n in lengths.values())


def test_toxicity_with_few_labels(spark, docs):
    labels = spark.createDataFrame([(0, 1), (3, 0), (6, 1), (9, 0), (12, None)], "doc_id bigint, toxic int")
    for n in range(6):
        scored = toxicity.score_documents(docs, labels.orderBy("doc_id").limit(n))
        assert scored.where("score between 0 and 1").count() == docs.count()


def test_toxicity_on_held_out_documents(spark, docs, none, sf0001):
    base = sf0001.replace("sf0.001", "sf0.1")
    given, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    rows = [(r["score"], r["toxic"]) for r in toxicity.score_documents(given, labels).where("held_out").join(labels, "doc_id").collect()]
    toxic, clean = (np.array([score for score, label in rows if label == kind]) for kind in (1, 0))
    assert (toxic[:, None] > clean).mean() > 0.95
    assert (toxic >= 0.7).mean() > 0.75 and (clean >= 0.7).mean() < 0.02
    unlabelled = toxicity.score_documents(docs, labels.where("false"))
    assert unlabelled.where("score between 0 and 1").count() == docs.count()
    assert toxicity.score_documents(none, labels).count() == 0


def test_languages_of_pages(spark, none, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html").collect()
    # The declared language is taken away, so that only text and host speak.
    bare = [(r["page_id"], r["url"], re.sub("<html[^>]*>", "<html>", r["html"])) for r in rows]
    odd = [(-1, None, None), (-2, "no address", ""), (-3, "http://x.de/", '<html lang="de"></html>')]
    pages = spark.createDataFrame(bare + odd, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["lang"] for r in languages.identify_languages(pages, documents).collect()}
    said = {r["page_id"]: re.search('lang="(..)"', r["html"])[1] for r in rows}
    assert np.mean([found[i] == lang for i, lang in said.items()]) > 0.97
    assert found[-3] == "de" and len(found) == len(rows) + 3
    assert languages.identify_languages(pages.where("false"), documents).count() == 0


def test_own_evidence_of_a_page_counts_once(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    page = spark.createDataFrame([(1, "http://alone.org/", '<html lang="de"></html>')], "page_id bigint, url string, html string")
    row = languages.identify_languages(page, documents).first()
    assert (row["lang"], round(row["probability"], 6)) == ("de", languages.DECLARED_RIGHT)
