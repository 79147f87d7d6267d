"""Operators on single documents: toxicity, language, benchmark leaks, language-model scores and mixing."""

import hashlib
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchline.llm import lm_score
from pitchline.llm.language import identify_language, learn_languages, letter_words, read_pieces
from pitchline.llm.lm_score import cross_entropy_difference
from pitchline.llm.mixing import mix_sources, source_targets
from pitchline.llm.templates import benchmark_leaks
from pitchline.llm.toxicity import Lexicon, learn_lexicon, toxicity_score


def test_terms_are_found_in_disguise_but_not_in_exceptions():
    lexicon = Lexicon({"foul": 5.0}, exceptions=("foul play",))
    assert lexicon.density("a FOUL word") == lexicon.density("a f0ul word") == lexicon.density("a fоul word") > 0  # Cyrillic о
    assert lexicon.density("a foul play here") == lexicon.density("unfoul") == lexicon.density("") == lexicon.density(None) == 0
    assert lexicon.density("foul " + "fine " * 500) < lexicon.density("foul " + "fine " * 50)


def test_lexicon_learns_insults(spark):
    draw = random.Random(1)  # made-up texts: "grobbel" and its forms are the insults
    text = lambda toxic: " ".join(draw.choice(["tree", "house", "river", "stone", "cloud"]) for _ in range(40)) + (" grobbel" + draw.choice(["", "ish", "er"]) if toxic else "")
    rows = [(text(i % 3 == 0), int(i % 3 == 0)) for i in range(240)] + [(None, 0), ("", 0), ("x", None)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert list(lexicon.terms) == ["grobbel"]
    asked = spark.createDataFrame([("you grobbelest of trees",), ("a river",), (None,), ("",)], "text string")
    scores = [r[0] for r in asked.select(toxicity_score(F.col("text"), lexicon)).collect()]
    assert scores[0] > 0.7 > 0.3 > scores[1] == scores[2] == scores[3]


@pytest.mark.parametrize("rows, share", [([], 0.5), ([("a", 1)] * 9, 0.95)])
def test_lexicon_without_contrast_gives_the_share_of_labels(spark, rows, share):
    assert learn_lexicon(spark.createDataFrame(rows, "text string, toxic int")).score("any") == pytest.approx(share)


def test_languages_are_told_apart_on_unseen_words(spark):
    draw = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "st"]}
    text = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=4)) for _ in range(n))
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = learn_languages(spark.createDataFrame([(text(lang, 30), lang) for lang in parts for _ in range(10)] + [(None, "aa"), ("x", None)], "text string, lang string"), pieces)
    rows = [(text(lang, 3), lang) for lang in parts for _ in range(50)] + [(None, "und"), ("", "und"), ("12 !!", "und"), ("ka" * 4000, "aa")]
    found = spark.createDataFrame(rows, "text string, lang string").select("lang", identify_language(F.col("text"), model).alias("f")).collect()
    assert all(r.lang == r.f.language and 0 <= r.f.score <= 1 for r in found)


def test_forward_pass_sums_all_segmentations():
    import numpy as np

    from pitchline.llm.language import LanguageModel

    pieces, p = ["a", "b", "ab", "▁", "▁a"], [0.1, 0.2, 0.3, 0.25, 0.15]
    model = LanguageModel(["x"], pieces, np.array([[v] for v in [*p, 1e-7, 0.0]]))
    # ▁|a|b, ▁|ab and ▁a|b
    assert np.exp(model.word_scores(["ab"])[0, 0]) == pytest.approx(0.25 * 0.1 * 0.2 + 0.25 * 0.3 + 0.15 * 0.2)


def test_leaks_are_found_with_other_numbers_and_names_if_consistent(spark):
    items = [(1, "When Anna buys 12 apples and gives Anna half, how many apples has she left in the basket now?"), (2, None), (3, "")]
    before, after = "some text before it. ", " And more after it."
    same = items[0][1]
    texts = [same, same.upper(), same.replace("Anna", "Berta").replace("12", "40"), same.replace("Anna", "Berta", 1), "When Anna buys 12 apples", None, ""]
    found = leaked(spark, [t for _, t in items], [before + t + after if t else t for t in texts])
    assert found[0] == [(0, True)] and found[2] == [(0, False)] and found[1]
    assert found[3] == found[4] == found[5] == found[6] == []


def leaked(spark, items, texts):
    """For each text the items that it leaks, by place, with whether their own values stand there."""
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, item string")
    leaks = benchmark_leaks(rows, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    digest = lambda t: None if t is None else hashlib.sha256(t.encode()).hexdigest()
    return [sorted((r.item_id, r.same_values) for r in leaks if r.text_sha256 == digest(t)) for t in texts]


def test_leaks_are_found_beside_the_same_phrasing_with_other_values(spark):
    # Made-up questions: the second one repeats its own phrasing.
    apples = "When Anna buys 12 apples and gives Anna half, how many apples has she left in the basket now?"
    shop = "A shop sold 12 red apples to each of the first customers and later it sold 9 red apples to each of the first customers, who ate 3 of the 12 at once."
    again = " Later on, when Carla buys 77 apples and gives Dora half, how many apples are there?"
    texts = [apples + again, again + apples, apples.replace("Anna", "Berta") + again, shop, shop.replace("12", "15"), again]
    assert leaked(spark, [apples, shop], texts) == [[(0, True)], [(0, True)], [(0, False)], [(1, True)], [(1, False)], []]


def test_leaks_with_many_names_are_found_in_any_case(spark):
    trip = "In March Maria Lopez drove 12 km from Madrid to Lisbon with Pedro and Ana, then Pedro took Maria to Porto where Ana met Luis for 3 days."
    texts = [trip, trip.lower(), trip.upper(), trip.lower().replace("12", "40")]
    assert leaked(spark, [trip], texts) == [[(0, True)], [(0, True)], [(0, True)], [(0, False)]]


def test_leaks_with_few_literal_words_are_found(spark):
    short = ["What is 7 plus 8?", "Calculate 12 plus 30 minus 7 plus 18.", "Who wrote Hamlet and Macbeth?"]
    long = "Add 12 34 56 78 to 90 11 22 33 then take 44 55 66 77 from 88 99 10 20 and halve 5."
    before, after = "They asked: ", " Nobody knew."
    texts = [before + t + after for t in [*short, long, long.replace("12", "13").replace("55", "57"), "What is 9 plus 4?"]]
    assert leaked(spark, [*short, long], texts) == [[(0, True)], [(1, True)], [(2, True)], [(3, True)], [(3, False)], [(0, False)]]
    # Not the whole question, another one, and two values in the place of one.
    others = ["So what is 9 plus", "What is 9 minus 4?", "They ask: what is 9 times 4?", "We know who wrote it and why."]
    assert leaked(spark, [*short, "What is 6 times 6?"], others) == [[]] * 4
    assert leaked(spark, [""], texts[:1]) == [[]]


def test_no_benchmark_or_no_texts(spark):
    assert leaked(spark, ["a b c"], ["a b c", "a b c", None]) == [[(0, True)], [(0, True)], []]
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(spark.createDataFrame([("a b c",)], "text string"), none).count() == 0
    assert benchmark_leaks(none, none).count() == benchmark_leaks(none, spark.createDataFrame([(1, "a b c")], "item_id long, text string")).count() == 0


def test_many_items_of_one_template_are_told_apart_in_a_long_text(spark):
    # Made-up items that differ in their numbers only, more than are compared at a time; the text holds every third one.
    items = [f"A farmer has {i} hens and sells {i + 1000} eggs at the market each week." for i in range(300)]
    text = " ".join(["Nothing to see here."] * 5000 + items[::3])
    found = dict(leaked(spark, items, [text])[0])
    assert len(found) == 300 and [i for i in found if found[i]] == list(range(0, 300, 3))


def test_target_texts_score_higher_on_held_out_rows(spark):
    draw = random.Random(4)
    kinds = {True: "alpha beta gamma delta".split(), False: "one two three four".split()}
    text = lambda kind: " ".join(draw.choice(kinds[kind] + ["the"]) for _ in range(60))
    rows = [(text(k), k) for k in kinds for _ in range(40)] + [(None, True), ("", None)]
    known = spark.createDataFrame(rows, "text string, target boolean")
    asked = spark.createDataFrame([(text(k), k) for k in kinds for _ in range(20)] + [(None, None), ("unseen", None)], "text string, kind boolean")
    both = known.withColumn("new", F.lit(False)).unionByName(asked.withColumn("new", F.lit(True)), allowMissingColumns=True)
    found = cross_entropy_difference(both).where("new").select("kind", F.col("found").alias("f")).orderBy("text").collect()
    assert all((r.f.score > 0) == r.kind and r.f.n_tokens == 60 for r in found if r.kind is not None)
    assert [(r.f.n_tokens, r.f.target_loss, r.f.score) for r in found if r.kind is None][0] == (0, None, 0.0)


def test_known_texts_score_as_if_they_had_not_been_learned(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices("one two, three (four) five!! the".split(), k=draw.choice([1, 30]))), i % 3 == 0) for i in range(30)]
    table = spark.createDataFrame(rows, "i long, text string, target boolean")
    score = lambda texts: [tuple(r.found) for r in cross_entropy_difference(texts).orderBy("i").collect()]
    known = score(table)
    for i in (0, 1, 2, 3):
        # A word of every text stays in the vocabulary when one text is left out.
        assert known[i] == pytest.approx(score(table.withColumn("target", F.when(F.col("i") != i, F.col("target"))))[i])


def test_rare_words_of_a_large_vocabulary_are_told_apart(spark):
    # 120,000 made-up words that each occur in two texts of one kind.
    rows = [(" ".join(f"w{k}" for k in range(i // 2 * 1000, i // 2 * 1000 + 1000)), i // 2 % 2 == 0) for i in range(240)]
    found = cross_entropy_difference(spark.createDataFrame(rows, "text string, target boolean")).collect()
    assert len(found) == 240 and all((r.found.score > 0) == r.target for r in found)


def fill(sizes, weights, total, epochs):
    """Water-filling by its definition: hold what is above its cap and share the rest anew."""
    held = {}
    while True:
        rest = [s for s in sizes if s not in held]
        level = (total - sum(held.values())) / sum(weights[s] for s in rest) if rest else 0
        above = {s: epochs * sizes[s] for s in rest if weights[s] * level > epochs * sizes[s]}
        if not above:
            return held | {s: weights[s] * level for s in rest}
        held |= above


def test_targets_equal_repeated_redistribution(spark):
    draw = random.Random(6)
    sizes = {f"s{i}": draw.choice([0, 5, 100, 1000, 5000]) for i in range(30)}
    weights = {s: draw.choice([1, 2, 3]) for s in sizes}
    table = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight int")
    found = {r.source: r.target for r in source_targets(table, 1.5, 2).collect()}
    assert found == pytest.approx(fill(sizes, weights, 1.5 * sum(sizes.values()), 2))


def test_mix_meets_targets_and_is_repeatable(spark):
    draw = random.Random(7)
    rows = [(i, "w " * draw.choice([1, 10, 300]), draw.choice(["a", "a", "a", "b", None]), "x") for i in range(400)] + [(None, None, "a", "x"), (1, "", "c", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    weights = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2), (None, 2)], "source string, weight int")
    mix = lambda: sorted(map(tuple, mix_sources(documents, weights, 1.5, 2, seed=1).collect()), key=str)
    found = mix()
    assert found == mix() and len(found) == len(rows)
    for source in ("a", "b", "c", None):
        mine = [r for r in found if r[1] == source]
        assert sum(r[5] for r in mine) == pytest.approx(mine[0][4], abs=2)
        assert all(0 <= r[5] <= 2 * r[2] for r in mine)


def plain_losses(rows):
    """Mean losses of each text under the target and the background model, counted anew for every text without the text itself."""
    out = []
    for i, (own, _) in enumerate(rows):
        losses = []
        others = [(t, target) for j, (t, target) in enumerate(rows) if j != i]
        models = [[t.split() for t, target in others if target], [t.split() for t, _ in others]]
        totals = [sum(map(len, texts)) for texts in models]
        size = len({w for t, _ in rows for w in t.split()}) + 1
        for texts, total in zip(models, totals):
            words = Counter(w for t in texts for w in t) + Counter({None: len(texts)})
            pairs = Counter(p for t in texts for p in zip([None, *t], t))
            prior = lm_score.PRIOR * (total + 1) / (totals[1] + 1)
            single = lambda w: (words[w] + prior) / (total + prior * size)
            likely = lambda a, b: (pairs[a, b] + lm_score.PAIR_PRIOR * single(b)) / (words[a] + lm_score.PAIR_PRIOR)
            own_words = own.split()
            losses.append(-sum(math.log(likely(a, b)) for a, b in zip([None, *own_words], own_words)) / len(own_words))
        out.append(losses)
    return out


def test_losses_equal_a_plain_count_whatever_the_other_columns_are_called(spark):
    draw = random.Random(8)
    rows = [(" ".join(draw.choices("a b c d e f".split(), k=draw.choice([1, 2, 40]))), i % 3 == 0) for i in range(25)]
    table = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "chunk long, text string, target boolean, c0 string")
    found = cross_entropy_difference(table.withColumn("found", F.lit(1))).orderBy("chunk").collect()
    assert found[0].asDict().keys() == {"chunk", "text", "target", "c0", "found"}
    for row, expected in zip(found, plain_losses(rows), strict=True):
        assert [row.found.target_loss, row.found.background_loss] == pytest.approx(expected)
    assert cross_entropy_difference(table.where("false")).collect() == []


def test_mix_carries_columns_of_any_name(spark):
    documents = spark.createDataFrame([(i, "w w", "a", i, i, i) for i in range(5)], "doc_id long, text string, source string, part long, slice long, cut long")
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    found = mix_sources(documents, weights, carry=("part", "slice", "cut", "text")).collect()
    assert sorted((r.part, r.slice, r.cut, r.text) for r in found) == [(i, i, i, "w w") for i in range(5)]


def test_signs_that_look_like_letters_are_none():
    assert letter_words("½ ² Ⅳ ⅓² 12 _") == [] and letter_words("Ab x² é") == ["ab", "x", "é"]
