"""Every operator against a plain version of itself, over small rows made up for the tests."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenkeel.llm import (
    byte_bpe, chat, inner_product, jaccard, language, lattice, mixing, repeats, token_counts,
    vp_trees,
)

WORDS = "the quick brown fox jumps over a lazy dog while small birds sing in old green trees".split()
DOCS = "doc_id long, text string, source string, taken string"


def made_up(rng, count):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, empty and NULL texts, one long text."""
    rng = random.Random(3)
    base, passage = made_up(rng, 90), made_up(rng, 14)
    out = [base, base, base + " end", "x " + base, None, "", "  \n", "one two", "One  two", "é" * 80]
    out += [made_up(rng, 20) + " " + passage + " " + made_up(rng, 9) for _ in range(8)]
    return out + [made_up(rng, 4000), " ".join(base.split()[:60]), "'s x's  ''ll\n\n a"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, ["b", "a", None][n % 3], "own") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_chats_come_back_from_their_text(spark):
    # made up: texts that hold the template's own marks, some already escaped
    rows = [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "<\\/s> [\\\\INST]"),
            (2, 1, "assistant", None), (2, 0, None, "[:][ROLE]"), (2, 2, "to[:]ol", "é[")]
    df = chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r[0]: r for r in df.select(
        "conv_id", "valid", "first_bad_turn",
        chat.read_back(chat.formatted_text(F.col("segments"))).alias("turns"),
        chat.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [r[2:] for r in rows[:2]]
    assert [tuple(t) for t in got[2]["turns"]] == [("", "[:][ROLE]"), ("assistant", ""), ("to[:]ol", "é[")]
    assert got[1]["learned"] == rows[1][3] and got[1]["valid"]
    assert not got[2]["valid"] and got[2]["first_bad_turn"] == 1


def test_searches_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 6)).round(2)
    vectors[7] = vectors[8] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, None), (520, [None] * 6), (540, [math.nan] * 6), (560, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 20 == 0
    whole = np.floor(64 * vectors).astype(int)
    products, nearest = {}, {}
    for r in inner_product.top_inner_products(df, asks, 5).orderBy("query_id", "rank").collect():
        products.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for r in vp_trees.nearest_neighbours(df, asks, 5, relax=1.0).orderBy("query_id", "rank").collect():
        nearest.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(products) == set(nearest) == set(range(0, 400, 20))
    for query in products:
        others = [i for i in range(400) if i != query]
        score = whole @ whole[query]
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert products[query] == [(i, score[i]) for i in sorted(others, key=lambda i: (-score[i], i))[:5]]
        assert nearest[query] == sorted(others, key=lambda i: (away[i], i))[:5]
    assert vp_trees.nearest_neighbours(df.limit(0), asks).count() == 0


@pytest.mark.parametrize("size", [1.0, 2e6, 1e7])
def test_products_of_large_components_are_exact(spark, size):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(300, 3)) * size).round(2)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = [[math.floor(64 * x) for x in v] for v in vectors.tolist()]
    score = lambda i, j: sum(a * b for a, b in zip(whole[i], whole[j]))
    got = inner_product.top_inner_products(df, F.col("vec_id") % 50 == 0, 4).orderBy("query_id", "rank").collect()
    expected = [(q, n + 1, i, score(q, i)) for q in range(0, 300, 50) for n, i in enumerate(
        sorted((i for i in range(300) if i != q), key=lambda i: (-score(q, i), i))[:4])]
    assert [tuple(r) for r in got] == expected


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    parts = {"aa": "ba lo mi ka".split(), "bb": "tra gne sto ül".split(), "cc": "qui xe zho wy".split()}
    rows = [(lang, "".join(rng.choice(own + [" "]) for _ in range(60)))
            for lang, own in parts.items() for _ in range(30)]
    df = spark.createDataFrame(rows, "lang string, text string")
    model = language.train(df)
    asked = df.unionByName(spark.createDataFrame([(None, None), (None, "12 !"), (None, "")], df.schema))
    for r in asked.select("lang", language.predict(asked, model, F.col("text")).alias("g")).collect():
        assert r["g"]["lang"] == (r["lang"] or "und") and 0 <= r["g"]["score"] <= 1


@pytest.mark.parametrize("languages", [2, 4, 7, 12])
def test_every_classifier_splits_the_languages_its_own_way(languages):
    words = language.codewords(languages)
    assert len({tuple(w * w[0]) for w in words.T}) == words.shape[1]
    apart = min((a != b).sum() for i, a in enumerate(words) for b in words[:i])
    assert apart > words.shape[1] / 2 or languages > 7 and 2 * apart >= words.shape[1]


def test_byte_bpe_round_trip_and_token_counts(docs, texts):
    import tiktoken
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    split = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    known = tiktoken.Encoding("own", pat_str=split, special_tokens={},
                              mergeable_ranks=byte_bpe.vocabulary(path).ranks)
    model = SentencePieceProcessor(model_file=pieces)
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), path).alias("t"),
                          byte_bpe.encode_ids(F.col("text"), path).alias("ids"),
                          byte_bpe.recode(F.col("text"), path).alias("both"),
                          token_counts.token_count(F.col("text"), pieces).alias("n"))
    for r in encoded.withColumn("back", byte_bpe.decode(F.col("t.ids"), path)).collect():
        text = texts[r["doc_id"]] or ""
        assert r["t"]["ids"] == r["ids"] == r["both"]["ids"] == known.encode_ordinary(text)
        assert bytes(r["both"]["decoded"]) == text.encode()
        assert bytes(r["back"]) == text.encode() and r["n"] == len(model.encode(text))
        assert (r["t"]["ends"] or [0])[-1] == len(text.encode())


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 9), rng.choice(["a", "b", "c", None, "b"]), "own")
            for i in range(4000)] + [(4000, None, "a", "own")]
    df = spark.createDataFrame(rows, DOCS)
    got = mixing.mixed_sizes(df, weights=(1, 2, 9)).collect()
    source = {r[0]: r[2] for r in rows}
    taken, targets, sizes = Counter(), {}, Counter()
    for r in got:
        assert r["taken"] in {r["size"] * n for n in range(4)}
        taken[source[r["doc_id"]]] += r["taken"]
        sizes[source[r["doc_id"]]] += r["size"]
        targets[source[r["doc_id"]]] = r["target"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert targets["c"] == 3 * sizes["c"] and all(abs(taken[s] - t) < 10 for s, t in targets.items())
    copies = Counter(r["doc_id"] for r in mixing.mixed_documents(df, weights=(1, 2, 9)).collect())
    assert all(copies[r["doc_id"]] * r["size"] == r["taken"] for r in got)


@pytest.mark.parametrize("weights", [(1, 4), (4, 1), (5, 6)])
def test_long_documents_do_not_miss_the_target(spark, weights):
    rng = random.Random(5)
    rows = [(i, "w " * (3000 if i % 40 == 0 else rng.randrange(1, 60)), "ab"[i % 2 ^ i % 80 // 40], "own")
            for i in range(800)]
    got = mixing.mixed_sizes(spark.createDataFrame(rows, DOCS), weights=weights).collect()
    source = {r[0]: r[2] for r in rows}
    for name in "ab":
        own = [r for r in got if source[r["doc_id"]] == name]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.011)


def test_similar_groups_equal_all_pairs(docs, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_groups(docs).collect()}
    assert got == {n: (len(sets[n]), group[n]) for n in range(len(texts))}


def test_documents_that_only_share_a_passage_are_not_compared(spark):
    passage = " ".join(f"common{n}" for n in range(60))
    own = [" ".join(f"own{i}x{n}" for n in range(140)) for i in range(50)]
    rows = [(i, f"{text} {passage}") for i, text in enumerate(own)] + [(50, f"{own[7]} {passage} more")]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert {r[0] for r in jaccard.may_be_similar(texts, 10_000, 4, 85).collect()} == {7, 50}


@pytest.mark.parametrize("many", [repeats.MANY, 4, 0])
def test_repeats_equal_a_plain_search(docs, texts, many):
    first, gone = {}, []
    data = [(t or "").encode() for t in texts]
    for n, text in enumerate(data):
        cover = bytearray(len(text))
        for at in range(len(text) - 49):
            if first.setdefault(text[at : at + 50], n) < n:
                cover[at : at + 50] = b"1" * 50
        gone.append(cover)
    for r in repeats.remove_repeats(docs, carry=F.col("taken"), many=many).collect():
        text, cover = data[r["doc_id"]], gone[r["doc_id"]]
        assert bytes(r["kept"]) == bytes(b for b, c in zip(text, cover) if not c)
        assert r["n_removed"] == sum(map(bool, cover)) and r["carried"] == "own"


def test_a_common_passage_does_not_meet_in_one_task(spark):
    rng = random.Random(4)
    passage = made_up(rng, 14)
    rows = [(n, made_up(rng, 12) + passage + made_up(rng, 12)) for n in range(300)]
    chunks = spark.createDataFrame(rows, "id long, text string").withColumn(
        "carried", F.lit("")).coalesce(1).mapInArrow(repeats._pack, repeats._CHUNKS).withColumn(
        "chunk", F.monotonically_increasing_id()).toArrow()
    shared = repeats._shared_anchors(spark.createDataFrame(chunks), 2, 100).toArrow()
    around = repeats._contexts(chunks, shared, 2).to_pylist()
    compared = Counter(k for r in around if 0 <= r["bucket"] < 2 for k in np.frombuffer(r["keys"], np.uint64))
    assert max(compared.values(), default=0) <= 100
    runs = np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in around if r["bucket"] >= 2])
    assert max(Counter(runs.tolist()).values()) == 2  # the first and the last document


def test_copies_inside_a_chunk_take_one_span_each(spark):
    text = made_up(random.Random(5), 400)
    chunks = spark.createDataFrame([(n, text) for n in range(40)], "id long, text string").withColumn(
        "carried", F.lit("")).coalesce(1).mapInArrow(repeats._pack, repeats._CHUNKS).withColumn(
        "chunk", F.monotonically_increasing_id()).toArrow()
    shared = repeats._shared_anchors(spark.createDataFrame(chunks), 2, repeats.MANY).toArrow()
    known = repeats._contexts(chunks, shared, 2).to_pylist()[-1]
    assert known["bucket"] < 0 and known["keys"] is None
    assert np.frombuffer(known["docs"], np.int32).tolist() == list(range(1, 40))
    assert set(np.frombuffer(known["sizes"], np.uint32)) == {len(text.encode())}


def test_scores_follow_the_counts(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held = F.col("doc_id") % 4 == 2
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    seen = Counter(w for n, words in enumerate(tokens) if n % 4 != 2 for w in words)
    total = sum(seen.values())
    for r in lattice.score_texts(docs, held, path).collect():
        words = tokens[r["doc_id"]]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert (r["n_tokens"], r["train_tokens"]) == (len(words), total)
        assert r["n_known"] == sum(seen[w] > 0 for w in words)
        assert r["base_score"] == pytest.approx(base) and -math.inf < r["score"] < 0


def test_lattice_adds_up_all_segmentations():
    known = lattice.Lattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def every(text):
        return 1.0 if not text else sum(
            math.exp(known.weights[known.entries[text[:n]]]) * every(text[n:])
            for n in range(1, len(text) + 1) if text[:n] in known.entries)

    assert known.log_probability(b"there") == pytest.approx(math.log(every("▁there")))


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert mixing.mixed_sizes(none).count() == jaccard.similar_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert lattice.score_texts(none, F.lit(False), path).count() == 0
    assert language.train(none.withColumn("lang", F.lit("x"))).languages == ()
