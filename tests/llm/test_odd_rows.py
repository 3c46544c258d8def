"""Operators and pipeline stages on odd rows: NULLs in every column, repeated rows, empty texts, and
extra columns named like ones the operators use themselves."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from evenkeel.llm import inner_product, jaccard, language, lattice, mixing, repeats, vp_trees

CLASHING = ("size", "taken", "target", "node", "component", "first", "mark", "word", "words", "chunk",
            "kept", "carried", "others", "_guess", "_listed", "ids", "score", "rank", "copies")
PASSAGE = " ".join(f"green{n} hills" for n in range(12))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: 1 and 2 are copies, 3 and 4 share a passage, 5 to 7 and the one without
    an id have little or nothing to read, and 8 is there twice."""
    said = [f"{a} {b} walks to the {a} market and {b} sings" for a, b in zip("abcdefgh", "stuvwxyz")]
    rows = [(1, " ".join(said), "x", "en"), (2, " ".join(said), None, None),
            (3, f"one two three {PASSAGE} four five", "x", "en"), (4, f"six {PASSAGE} seven eight nine", "y", "en"),
            (5, None, "x", "en"), (6, "", None, None), (7, " 12 !", "y", None), (None, None, None, None),
            (8, "der hund läuft über die straße und bellt", "y", "de")]
    df = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, source string, lang string")
    df = df.withColumn("n_chars", F.length("text").cast("bigint"))
    return df.withColumns({name: F.lit("own") for name in CLASHING})


def test_operators_answer_every_row(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = sorted([1, 2, 3, 4, 5, 6, 7, 8, 8, -1])
    results = {
        "groups": jaccard.similar_groups(odd),
        "repeats": repeats.remove_repeats(odd),
        "mix": mixing.mixed_sizes(odd),
        "scores": lattice.score_texts(odd, F.col("doc_id") == 3, path),
        "languages": odd.select("doc_id", language.predict(odd, language.train(odd), F.col("text"))),
    }
    for name, result in results.items():
        found = [-1 if r["doc_id"] is None else r["doc_id"] for r in result.select("doc_id").collect()]
        assert sorted(found) == ids, name
    groups = {r["doc_id"]: r["component_id"] for r in results["groups"].collect()}
    assert groups == {None: None, **{n: n for n in range(1, 9)}, 2: 1}
    removed = {r["doc_id"]: r["n_removed"] for r in results["repeats"].collect()}
    assert removed[2] > 0 and removed[4] >= len(PASSAGE) and not any(removed[n] for n in (1, 3, 5, 6, 7, 8))


def test_searches_ignore_other_columns_and_rows_without_vectors(spark):
    rows = [(0, [1.0, 2.0]), (20, [1.0, 2.0]), (3, None), (None, [3.0, 1.0]), (5, [None, 1.0]), (7, [0.5, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns(
        {name: F.lit("own") for name in (*CLASHING, "query_id")})
    asks = F.col("vec_id") % 20 == 0
    for result in (vp_trees.nearest_neighbours(df, asks, 1), inner_product.top_inner_products(df, asks, 1)):
        assert {r["query_id"] for r in result.collect()} == {0, 20}


def test_stages_keep_columns_and_clean_documents(spark, odd):
    # Every stage is judged on its own input, and takes an empty table as well.
    kept = {"language": {1, 2, 3, 4, 8}, "similar documents": {None, 1, 3, 4, 5, 6, 7, 8},
            "repeated passages": {None, *range(1, 9)}}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, odd, "")
        if name in kept:
            assert {r["doc_id"] for r in result.select("doc_id").collect()} == kept[name], name
        if name != "tokens":
            assert result.columns == odd.columns
        assert stage(spark, odd.limit(0), "").count() == 0, name


def test_stages_send_long_texts_to_workers_in_small_batches(spark, odd):
    corpus_pipeline.known_language(spark, odd, "")
    long = spark.range(0, 64, numPartitions=1).select(F.repeat(F.lit("word "), 50_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"size": [batch.nbytes]})

    found = [r["size"] for r in long.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 64 * 250_000 and max(found) < corpus_pipeline.BATCH + 300_000
