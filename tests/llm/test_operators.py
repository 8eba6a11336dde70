"""Operators on small made-up rows, compared with brute force, round trips and reference libraries."""

from __future__ import annotations

import base64
import dataclasses
import functools
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from haulstat.llm import bpe, fingerprints, language, mixing, perplexity, quality, queries, simhash, top_k, toxicity
from haulstat.llm.line_runs import drop_repeated_lines

DOCS = "doc_id long, text string, lang string, source string"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, a null, empty and blank texts, a long one, and null columns."""
    rng = random.Random(5)
    texts = [made_up_text(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += [texts[0], texts[1], texts[2] + " x", None, "", " \n\t ", "é🙂 ß" * 40, made_up_text(rng, 20_000)]
    rows = [(i, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "b", None])) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_bpe_matches_tiktoken_and_decodes(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    reference = tiktoken.Encoding("reference", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = bpe.read_vocabulary(path)
    for row in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        assert row["tokens"] == reference.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    odd = ["a" * 4001, "ab" * 700, " " * 300 + "x", "€" * 99]
    assert [ids.tolist() for ids in bpe.encode_texts(odd, vocabulary)] == [reference.encode_ordinary(text) for text in odd]


def test_pipeline_tells_whether_tokens_decode_to_the_text(spark, docs, monkeypatch):
    good = corpus_pipeline.tokenize(spark, docs, "").collect()
    vocabulary = queries.vocabulary()
    assert {r["decodes_to_text"] for r in good} == {True} and len(good) == docs.count()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["tokens"] == next(bpe.encode_texts([texts[r["doc_id"]]], vocabulary)).tolist() and r["n_tokens"] == len(r["tokens"]) for r in good)
    # A made-up fault: the token of a single space stands for another byte.
    broken = [b"?" if token == b" " else token for token in vocabulary.tokens]
    monkeypatch.setattr(queries, "vocabulary", lambda: dataclasses.replace(vocabulary, tokens=broken))
    faulty = {r["doc_id"]: r["decodes_to_text"] for r in corpus_pipeline.tokenize(spark, spark.createDataFrame([(1, "a  b", "s"), (2, "ab", "s")], "doc_id long, text string, source string"), "").collect()}
    assert faulty == {1: False, 2: True}


def test_checked_encoding_works_in_slices_and_keeps_other_columns(spark, docs, monkeypatch):
    monkeypatch.setattr(bpe, "CHECKED_SLICE", 50)
    vocabulary = queries.vocabulary()
    plain = {str(r["doc_id"]): r["tokens"] for r in bpe.encode(docs, vocabulary).collect()}
    extra = docs.withColumns({"tokens": F.lit("mine"), "odd": F.array(F.lit(None).cast("string"))})
    found = bpe.encode_checked(extra, vocabulary).collect()
    assert {str(r["doc_id"]): r["tokens"] for r in found} == plain and all(r["decodes_to_text"] and r["odd"] == [None] for r in found)
    assert bpe.encode_checked(docs.limit(0), vocabulary).count() == 0


def test_simhash_groups_match_all_pairs(docs):
    found = {row["doc_id"]: row for row in simhash.near_duplicates(docs, words=2, max_bits=12).collect()}
    prints = {i: row["fingerprint"] % 2**64 for i, row in found.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 12)
    assert {i: row["component_id"] for i, row in found.items()} == group
    assert found[0]["component_id"] == found[60]["component_id"]


def test_a_cell_of_near_copies_is_connected():
    rng = np.random.default_rng(1)
    prints = np.unique(np.uint64(1) << rng.integers(0, 63, 500, np.uint64))
    links = list(simhash.cell_links(prints, np.zeros_like(prints), 2))
    assert len(links) == len(prints) - 1


def test_repeated_runs_are_deleted_once(spark):
    passage = "\n".join(f"line {i} has five words" for i in range(12))
    rows = [(1, f"start\n{passage}\nend"), (2, f"other\n{passage}"), (3, "line 1 has five words\nclean"), (4, passage), (5, None), (6, "")]
    kept = {row["doc_id"]: row["text"] for row in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: rows[0][1], 2: "other", 3: rows[2][1], 4: "", 5: None, 6: ""}


def delete_plainly(texts: dict[int, str], min_words: int) -> dict[int, str]:
    """Texts without later copies of repeated runs of lines, run by run."""
    lines = {i: text.split("\n") for i, text in sorted(texts.items())}
    runs = set()
    for i, own in lines.items():
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                words = [len(line.split()) for line in own[start:end]]
                if sum(words) >= min_words and (sum(words[1:]) < min_words or sum(words[:-1]) < min_words):
                    runs.add((i, start, end))
    first, gone = {}, {i: set() for i in lines}
    for i, start, end in sorted(runs):
        copy = tuple(lines[i][start:end])
        if copy not in first:
            first[copy] = (i, end)
        else:
            gone[i] |= set(range(max(start, first[copy][1]) if first[copy][0] == i else start, end))
    return {i: "\n".join(line for n, line in enumerate(own) if n not in gone[i]) for i, own in lines.items()}


@pytest.mark.parametrize("seed", range(4))
def test_repeated_runs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    pool = ["a b c", "d e", "f", "g h i j", "", "k l"][: 3 + seed]
    texts = {i: "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 14))) for i in range(25)} | {99: "\n".join(["a b c"] * 20)}
    rows = [(i, text, i, "mine") for i, text in texts.items()] * 2  # every row twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc long, runs string").repartition(4)
    found = drop_repeated_lines(docs, min_words=6).collect()
    expected = delete_plainly(texts, 6)
    assert sorted((r["doc_id"], r["text"]) for r in found) == sorted([*expected.items()] * 2)
    assert {(r["doc"] == r["doc_id"], r["runs"]) for r in found} == {(True, "mine")}


def test_first_of_overlapping_copies_stays(spark):
    line = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, "\n".join([line] * 20), None)], "doc_id long, text string, lines_deleted string")
    assert [tuple(r) for r in drop_repeated_lines(docs).collect()] == [(1, "\n".join([line] * 5), 15)]


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 6))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = top_k.top_k(frame.where("vec_id % 50 = 0"), frame, 7).collect()
    assert len(found) == 6 * 7
    for query in range(0, 300, 50):
        scores = sorted((-int(vectors[i] @ vectors[query]), i) for i in range(300) if i != query)[:7]
        assert [(-r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == scores
    assert top_k.top_k(frame.limit(0), frame).count() == 0


def test_vectors_with_missing_or_infinite_components_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k.integer_vectors(frame, "embedding", 1024).collect()] == [(1, [512, -2])]


def test_mix_reaches_its_targets(docs):
    rows = mixing.mix_sources(docs, block_words=16).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5), block_words=16).collect()))


def test_mix_has_a_row_for_each_repeated_row(spark):
    rows = [(1, None, "a"), (1, None, "a"), (1, "", "a"), (None, "", None), (None, "", None), (2, "one two", "a"), (2, "one two", "a")]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((str(r["doc_id"]), r["size"]) for r in found) == [("1", 0)] * 3 + [("2", 2)] * 2 + [("None", 0)] * 2


def test_pipeline_keeps_texts_with_missing_or_repeated_ids(spark):
    rng = random.Random(8)
    texts = [made_up_text(rng, 60) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[4]), (9, texts[5]), (3, texts[5])]
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    expected = sorted(map(str, [*rows[:5], rows[7]]))
    assert sorted(str((r["doc_id"], r["text"])) for r in kept.collect()) == expected
    assert sorted(str((r["doc_id"], r["text"])) for r in corpus_pipeline.mix_to_weights(spark, kept, "").collect()) == expected


def test_targets_stop_at_three_times_the_size():
    assert mixing.target_sizes({"a": 10, "b": 90, "c": 900}, {"a": 1, "b": 1, "c": 1}) == {"a": 30.0, "b": 270.0, "c": 700.0}


def test_language_model_is_normalised_and_counts_words(docs):
    model = perplexity.fit_language_model(docs.where("doc_id < 50"))
    context = 0
    for byte in b"abc":
        context = context << 8 | byte
    following = docs.sparkSession.range(context << 8, (context << 8) + 256).toDF("key")
    assert abs(sum(10.0 ** r["log"] for r in perplexity.gram_logs(model.gram_counts, model.top, following).collect()) - 1) < 1e-6
    rows = {row["doc_id"]: row for row in perplexity.score_texts(docs, model).collect()}
    assert len(rows) == docs.count()
    texts = {row["doc_id"]: perplexity.tokens_of(row["text"]) for row in docs.collect()}
    known = {token for i in range(50) for token in texts[i]}
    assert {i: r["n_known"] for i, r in rows.items()} == {i: sum(t in known for t in tokens) for i, tokens in texts.items()}
    assert rows[63]["n_tokens"] == 1 and rows[63]["score"] == rows[64]["score"]


def weigh_plainly(train: list[str], text: str) -> float:
    """Log10 probability of ``text`` by context-tree weighting, one decision and context after the other."""

    def steps(text: str):
        data = b"\n" * 5 + b" ".join(perplexity.tokens_of(text))
        for at in range(5, len(data)):
            for bit in range(8):
                yield data[at - 5 : at], (256 | data[at]) >> (8 - bit), data[at] >> (7 - bit) & 1

    counts, longer = {}, {}
    for context, node, bit in (step for text in train for step in steps(text)):
        for depth in range(6):
            counts.setdefault((context[5 - depth :], node), [0, 0])[bit] += 1
            if depth < 5:
                longer.setdefault((context[5 - depth :], node), set()).add((context[4 - depth :], node))

    def own(place) -> float:
        zeros, ones = counts[place]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def weight(place) -> float:
        return np.logaddexp(own(place), sum(map(weight, longer[place]))) - math.log(2) if place in longer else own(place)

    total = 0.0
    for context, node, bit in steps(text):
        p, left = 0.0, 1.0
        path = [place for depth in range(6) if (place := (context[5 - depth :], node)) in counts]
        for place in path:
            stop = 1.0 if place == path[-1] else math.exp(own(place) - math.log(2) - weight(place))
            p, left = p + left * stop * (counts[place][1] + 0.5) / (sum(counts[place]) + 1), left * (1 - stop)
        p = p if path else 0.5
        total += math.log10(p if bit else 1 - p)
    return total


@pytest.mark.parametrize("min_share", [2.0**-23, 0.01, 1.0])
def test_rare_contexts_count_in_full(spark, min_share):
    rng = random.Random(3)
    texts = [made_up_text(rng, 30) for _ in range(12)] + ["zebra quagga", "unseen ÿ"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = perplexity.fit_language_model(rows.where("doc_id < 13"), min_share=min_share)
    for row in perplexity.score_texts(rows, model).collect():
        assert row["score"] == pytest.approx(weigh_plainly(texts[:13], texts[row["doc_id"]]), abs=1e-6)


def test_fingerprints_of_equal_texts_are_equal(docs):
    lexicon = fingerprints.learn_lexicon(docs)
    rows = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_texts(docs, lexicon, ["doc_id"]).collect()}
    assert len(rows) == docs.count() and rows[0] == rows[60] != rows[1] and rows[63] == rows[64]


def test_fingerprint_parts_hash_the_sorted_terms_of_each_subset(spark, docs):
    lexicon = fingerprints.learn_lexicon(docs, least_share=0.03)
    size = lexicon.count() // 2 + 1
    places = {(r["term"] % size, r["term"] % 2**64 >> 58) for r in lexicon.collect()}
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_texts(docs, lexicon, ["doc_id"]).collect()}
    words = F.array_distinct(F.transform(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda word: F.xxhash64(word)))
    terms = {r[0]: sorted(t for t in r[1] if (t % size, t % 2**64 >> 58) in places) for r in docs.select("doc_id", words).collect()}
    wanted = [(i, part, [t for t in own if not t & mask]) for i, own in terms.items() for part, mask in enumerate(fingerprints.subset_masks())]
    hashed = spark.createDataFrame(wanted, "i long, p int, own array<long>").select("i", "p", F.size("own").alias("size"), (F.pmod(F.xxhash64("own"), F.lit(65535)) + 1).alias("hash"))
    for row in hashed.where(F.col("i").isin([i for i, own in terms.items() if own])).collect():
        assert found[row["i"]][4 * row["p"] : 4 * row["p"] + 4] == (f"{row['hash']:04X}" if row["size"] else "0000")
    assert sum(len(value) == 4 * fingerprints.PARTS for value in found.values()) > 40


def test_language_of_unseen_words_comes_from_their_letters(spark):
    rows = [(i, "the thing is there", "en") for i in range(9)] + [(i + 9, "der schein ist schon", "de") for i in range(9)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(1, "there"), (2, "schonschein"), (3, "12 !"), (4, None)], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.predict_language(texts, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]


def test_letters_late_in_a_long_run_tell_its_language(spark):
    rows = [(i, "x" * 50 + "thing", "en") for i in range(9)] + [(i + 9, "x" * 50 + "schein", "de") for i in range(9)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(1, "q" * 60 + "thing"), (2, "q" * 60 + "schein")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.predict_language(texts, model).orderBy("doc_id").collect()] == ["en", "de"]


def test_clauses_weigh_what_governs_an_insult():
    weights = {"fool$": 4.0}

    def score(text: str) -> float:
        return toxicity.clause_features([text], weights)[0, 1]

    assert score("you fool") > score("a fool") > score("he said fool") > 0
    assert score("not fool") < score("a fool") and score("a tool. you") == 0
    assert score("a fool fool") > 2 * score("a fool") and score("not a b fool") == score("a fool")


@pytest.mark.parametrize(
    ("text", "threat"),
    [
        ("i will kill you", True), ("ich werde dich heute töten", True), ("kill the old process", False), ("i will not kill you", False),
        ("kill it. you", False), ("kill a b c d you", False), ("you must kill", True), ("", False),
    ],
)  # made up
def test_threats_need_a_target_nearby(text, threat):
    assert (toxicity.clause_features([text], {})[0, 1] > 0) == threat


def test_composition_reads_what_the_first_transducer_writes():
    words = toxicity.TARGET, toxicity.INSULT, toxicity.NEGATION, toxicity.OTHER, toxicity.THREAT, toxicity.REPORT, toxicity.END
    rng = random.Random(2)

    def any_transducer(states: int) -> toxicity.Transducer:
        return toxicity.transducer(states, {(s, w): (rng.randrange(states), rng.choice(words), rng.choice([0.5, 1.0, 2.0])) for s in range(states) for w in words})

    first, second = any_transducer(3), any_transducer(4)
    both = toxicity.compose(first, second)
    one = two = joint = 0
    for word in rng.choices(words, k=300):
        middle, factor = first.writes[one, word], first.factors[one, word]
        expected = second.writes[two, middle], factor * second.factors[two, middle]
        assert (both.writes[joint, word], both.factors[joint, word]) == expected
        one, two, joint = first.moves[one, word], second.moves[two, middle], both.moves[joint, word]


def test_held_out_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    right = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] >= 0.9


def test_held_out_toxicity_by_precision_and_recall(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    held_out = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    counts = {(r["predicted"], r["toxic"]): r["count"] for r in held_out.groupBy("predicted", "toxic").count().collect()}
    found, missed, false = counts.get((1, 1), 0), counts.get((0, 1), 0), counts.get((1, 0), 0)
    assert found / (found + false) >= 0.75 and found / (found + missed) >= 0.75


def test_models_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, label int")
    assert quality.score_quality(docs, quality.fit_quality(docs, none)).count() == docs.count()
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).count() == docs.count()
