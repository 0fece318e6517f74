"""Text operators against plain versions, round trips and held-out accuracy, on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from histograph.llm import chat, hmm, licenses, merkle, mixing, packing, quality, resampling, simhash, substrings
from histograph.llm.tokens import tokenizer_spec
from tests.llm import references as ref

VOCABULARY = ["river", "Stone", "cloud,", "of", "the", "the", "a", "it's", "über", "9", "wind.", "leaf", "and", "then", "ran"]


def sentence(rng, n):
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", " ", " ", "\n", "\t ", "\n\n"]) for _ in range(n))


def made_up_texts():
    """Plain, null, empty, blank, repeated, overlapping and very long texts."""
    rng = random.Random(3)
    passage = sentence(rng, 60)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(25)]
    texts += [None, "", " \n\t", "one", "same same " * 40, passage, passage.upper(), passage + "end", "start " + passage]
    texts += [sentence(rng, 30) + passage[20:] + sentence(rng, 9), texts[0], texts[0], sentence(rng, 9000), "<|endoftext|> A <|ENDOFTEXT|>"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, ["en", None, "de"][i % 3], f"s{i % 4}", i, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, length long, score double, kept_text string")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_bins_equal_best_fit_decreasing_piece_by_piece():
    for seed in range(40):
        rng = random.Random(seed)
        lengths = [rng.randint(1, 50) for _ in range(rng.randint(0, 150))]
        free = []
        for length in sorted(lengths, reverse=True):
            fitting = [i for i, room in enumerate(free) if room >= length]
            if fitting:
                free[min(fitting, key=lambda i: free[i])] -= length
            else:
                free.append(50 - length)
        used = Counter()
        plan = packing.plan_bins(Counter(lengths), 50)
        for length, count in Counter(lengths).items():
            for rank in range(count):
                row = max((r for r in plan.tolist() if r[0] == length and r[1] <= rank), key=lambda r: r[1])
                used[row[3] + (rank - row[1]) // row[2]] += length
        assert sorted(50 - n for n in used.values()) == sorted(free)


def test_packing_places_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_str(tokenizer_spec())
    rows = packing.pack(docs, tokenizer_spec(), capacity=64, with_ids=True).collect()
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for t in texts]
    expected = {(i, *piece) for i, x in enumerate(ids) for piece in ref.crc_pieces(x, 64)}
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    assert all(ids[r.doc_id][r.start : r.start + r.length] == r.ids for r in rows)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.1 * sum(map(len, ids)) / 64 + 1


def test_budgets_use_siblings_before_neighbours(spark):
    leaves = spark.createDataFrame(
        [("a", "x", "1", 10, 1.0), ("a", "x", "2", 1000, 1.0), ("a", "y", "3", 1000, 2.0), ("b", "x", "4", 1000, 4.0), ("c", "x", "5", 5, 0.0)],
        "domain string, lang string, source string, tokens long, weight double",
    )
    found = {r.source: r.budget for r in mixing.budgets(leaves, 800, max_epochs=1).collect()}
    assert found == pytest.approx({"1": 10, "2": 190, "3": 200, "4": 400, "5": 0})  # source 2 takes what 1 lacks
    found = {r.source: r.budget for r in mixing.budgets(leaves, 1e9, max_epochs=2).collect()}
    assert found == pytest.approx({"1": 20, "2": 2000, "3": 2000, "4": 2000, "5": 0})


def test_mixing_fills_each_budget_with_a_seeded_prefix(docs, texts):
    mixed, epoch = mixing.mix_sources(docs.withColumn("epoch", F.lit("other")), domain=F.lit("all"), total=9000.0)
    assert epoch == "epoch_"
    taken = Counter((r.doc_id, r[epoch]) for r in mixed.collect())
    assert set(taken.values()) == {1} and max(e for _, e in taken) < mixing.MAX_EPOCHS
    size = [len(ref.words_of(t)) for t in texts]
    assert abs(9000 - sum(size[i] for i, _ in taken)) <= max(size) / 2
    again, _ = mixing.mix_sources(docs.repartition(7), domain=F.lit("all"), total=9000.0)
    assert Counter((r.doc_id, r.epoch) for r in again.collect()) == taken


def test_one_long_document_neither_empties_a_source_nor_wastes_its_budget(spark):
    rows = [(1, "word " * 31, "a"), (2, "word " * 1000, "a"), (3, "word " * 50, "b")]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, source string, _copies string")
    for seed in range(6):
        mixed, _ = mixing.mix_sources(docs, seed=seed)
        found = mixed.collect()
        assert {r.source for r in found} == {"a", "b"} and abs(sum(len(r.text.split()) for r in found) - 1081) <= 500


@pytest.mark.parametrize("few", [0, 1 << 10])
def test_mixing_equals_a_document_by_document_selection(spark, monkeypatch, few):
    """Leaves take documents in order until one doesn't fit; what is left buys more, from the lowest branch up."""
    monkeypatch.setattr(mixing, "FEW", few)
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([0, 1, 5, 40, 300]), f"l{i % 3}", f"s{i * i % 7}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    leaves = sorted({("d", r[2], r[3]) for r in rows})
    weights = spark.createDataFrame([(*x, float(i % 4)) for i, x in enumerate(leaves)], "domain string, lang string, source string, weight double")
    total = 20_000.0
    found = Counter((r.doc_id, r.epoch) for r in mixing.mix_sources(docs, F.lit("d"), weights, total)[0].collect())

    size = {r[0]: len(r[1].split()) for r in rows}
    members = {x: [r[0] for r in rows if ("d", r[2], r[3]) == x] for x in leaves}
    sizes = spark.createDataFrame([(*x, sum(size[i] for i in members[x])) for x in leaves], "domain string, lang string, source string, tokens long")
    budgets = {(r.domain, r.lang, r.source): r.budget for r in mixing.budgets(sizes.join(weights, mixing.LEVELS), total).collect()}
    places = spark.range(400).select("id", *(F.xxhash64(F.lit(mixing.SEED), F.lit(e), "id").alias(f"e{e}") for e in range(4))).collect()
    expected, ends = Counter(), {}
    for leaf, ids in members.items():
        budget, tokens = budgets[leaf], sum(size[i] for i in ids)
        epochs = int(budget / tokens + 1e-9)
        expected.update((i, e) for i in ids for e in range(epochs))
        if epochs == mixing.MAX_EPOCHS or not budget:
            continue
        rest = budget - epochs * tokens
        left = rest
        for i in sorted(ids, key=lambda i: places[i][f"e{epochs}"]):
            if size[i] > left:
                ends[leaf] = [left, size[i], (i, epochs), not epochs and left == rest]
                break
            left -= size[i]
            expected[i, epochs] += 1
    bought = {leaf for leaf, x in ends.items() if x[3]}
    for depth in (2, 1, 0):
        for branch in {leaf[:depth] for leaf in ends}:
            inside = [leaf for leaf in ends if leaf[:depth] == branch]
            unspent, price, before = sum(ends[x][0] - ends[x][1] * (x in bought) for x in inside), 0, set(bought)
            for leaf in sorted(inside, key=lambda x: (ends[x][1] - 2 * ends[x][0], x)):
                price += 0 if leaf in before else ends[leaf][1]
                if price - ends[leaf][1] / 2 <= unspent:
                    bought.add(leaf)
    expected.update(ends[leaf][2] for leaf in bought)
    assert found == expected
    assert abs(sum(size[i] * n for (i, _), n in found.items()) - sum(budgets.values())) <= 150


def test_notices_match_all_exact_places_and_small_errors(spark):
    phrases = ["cc by", "general public license", "all rights reserved"]
    texts = [
        "All Rights\n Reserved. all rights reserved", "CC-BY-SA cc by cc by", "GNU Generel Public License", "ccby", None, "",
        "all rights were reserved", "éall rights reserved", "x" * 50_000 + " all rights reserved",
    ]
    rows = by_id(licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        n_words, places = ref.phrase_places(text, phrases)
        exact = {}
        for m in rows[i].matches:
            if m.errors == 0 and m.notice in phrases:
                exact.setdefault(m.notice, []).append(m.first_word)
        assert (rows[i].n_words, exact) == (n_words, places)
    assert [(m.label, m.errors, m.first_word, m.n_words) for m in rows[2].matches] == [("gpl", 1, 1, 3)]


# The conversations here are made up for the test.
CONVERSATION = [("system", "Be <turn> brief."), *[(r, f"{r} {i} \\! </turn> " + "word " * (i * 7 % 40)) for i in range(30) for r in ("user", "assistant")]]


def test_chat_windows_keep_every_turn_and_learn_it_once(spark):
    rows = [(1, i, *t) for i, t in enumerate(CONVERSATION)] + [(2, None, None, None), (2, 1, "assistant", ""), (None, 0, "a\nb", "long " * 500)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    windows = chat.format_conversations(turns, tokenizer_spec(), budget=120, history=40).orderBy("conv_id", "window").collect()
    one = [w for w in windows if w.conv_id == 1]
    assert [t for w in one for t in chat.read_turns(w.text[w.new_from :])] == CONVERSATION
    assert [chat.unescape(w.text[s.start : s.end]) for w in one for s in w.targets] == [t for r, t in CONVERSATION if r == "assistant"]
    assert len(one) > 5 and all(w.n_tokens <= 120 and chat.read_turns(w.text)[0] == CONVERSATION[0] for w in one)
    assert any(len(chat.read_turns(w.text[: w.new_from])) > 1 for w in one)
    assert [chat.read_turns(w.text) for w in windows if w.conv_id == 2] == [[("", ""), ("assistant", "")]]
    assert [chat.read_turns(w.text) for w in windows if w.conv_id is None] == [[("a\nb", "long " * 500)]]


def test_fingerprints_and_groups_match_brute_force(docs, texts):
    rows = by_id(simhash.near_copies(docs))
    prints = {i: ref.simhash(t) for i, t in enumerate(texts)}
    assert {i: r.simhash % (1 << 64) for i, r in rows.items()} == prints
    assert {i: r.component_id for i, r in rows.items()} == ref.components(prints)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(ref.components(prints).values()))


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 500).astype(np.uint64) * np.uint64(2)
    for errors in range(5):
        other = prints.copy()
        for i in range(len(other)):
            for bit in rng.choice(64, errors, replace=False):
                other[i] ^= np.uint64(1) << np.uint64(bit)
        shared = [set(), set()]
        for keys, values in zip(shared, (prints, other)):
            keys.update(zip(*(x.tolist() for x in simhash.bucket_keys(values)[::-1])))
        assert {owner for owner, _ in shared[0] & shared[1]} == set(range(500))


def test_repeated_windows_are_cut_exactly(docs, texts):
    kept, name = substrings.cut_repeats(docs, window=35)
    assert name == "kept_text_"
    rows = by_id(kept)
    assert [ref.words_of(rows[i][name]) for i in range(len(texts))] == ref.repeated(texts, 35)
    short, name = substrings.cut_repeats(docs.select("doc_id", "text"), window=5)
    rows = by_id(short)
    assert [ref.words_of(rows[i][name]) for i in range(len(texts))] == ref.repeated(texts, 5)
    with pytest.raises(ValueError, match="72"):
        substrings.cut_repeats(docs, window=72)


def labelled(spark, n=160):
    """Made-up good prose and shouted junk, alternately, with labels for three quarters of them."""
    rng = random.Random(8)
    rows = [(i, sentence(rng, 150) if i % 4 else " ".join(w.upper() + "!!" for w in sentence(rng, 150).split())) for i in range(n)]
    labels = [(i, int(i % 4 > 0), 0) for i in range(n) if i % 5] + [(None, 1, None), (1, 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_measures_and_held_out_accuracy(spark, docs, texts):
    good, labels = labelled(spark)
    rows = by_id(quality.judge(docs, labels.limit(0)))
    for i, text in enumerate(texts):
        r = rows[i]
        measured = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert measured == ref.measures(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and r.kept == (not r.base_failed)
    judged = quality.judge(good, labels).where("doc_id % 5 = 0 AND NOT base_failed").collect()
    assert len(judged) > 5 and np.mean([r.kept == (r.doc_id % 4 > 0) for r in judged]) > 0.9


def test_resampling_prefers_the_target(spark):
    good, labels = labelled(spark)
    rows = resampling.resample(good, labels).collect()
    assert abs(sum(r.kept for r in rows) - 0.75 * len(rows)) <= 3
    assert np.mean([r.kept == (r.doc_id % 4 > 0) for r in rows]) > 0.9


def test_kth_largest_is_exact_with_ties(spark):
    values = [random.Random(4).gauss(0, 1e3) for _ in range(500)] + [7.5] * 300
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 250, 400, 799, 800):
        assert resampling.kth_largest(rows, "v", k) == sorted(values, reverse=True)[k - 1]


def test_forward_recursion_and_counts_match_all_paths():
    rng = np.random.default_rng(0)
    emit = rng.random((8194, 2))
    model = hmm.Model(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), emit / emit.sum(axis=0))
    sequences = [rng.integers(0, 50, n) for n in (1, 5, 3)]
    first = np.cumsum([0, *map(len, sequences)])
    symbols, totals, moves = np.concatenate(sequences), [], np.zeros((2, 2))
    for s in sequences:
        paths = {}
        for code in range(2 ** len(s)):
            path = [code >> i & 1 for i in range(len(s))]
            p = model.start[path[0]] * model.emit[s[0], path[0]]
            for i in range(1, len(s)):
                p *= model.move[path[i - 1], path[i]] * model.emit[s[i], path[i]]
            paths[tuple(path)] = p
        totals.append(sum(paths.values()))
        for path, p in paths.items():
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / totals[-1]
    assert np.allclose(hmm.log10_likelihood(symbols, first, model), np.log10(totals))
    counts = hmm.expected_counts(symbols, first, model)
    assert np.allclose(counts.move, moves) and np.isclose(counts.emit.sum(), len(symbols)) and np.isclose(counts.start.sum(), 3)
    for piece in (1, 2, 3):
        assert all(map(np.allclose, hmm.expected_counts(symbols, first, model, piece), counts))


def test_long_texts_count_as_a_whole():
    rng = np.random.default_rng(1)
    model = hmm.Model(np.array([0.2, 0.8]), np.array([[0.99, 0.01], [0.02, 0.98]]), rng.random((50, 2)))
    first = np.cumsum([0, 700, 1, 64, 65, 300, 128])
    symbols = rng.integers(0, 50, first[-1])
    whole = hmm.expected_counts(symbols, first, model, 1000)
    assert np.isclose(whole.start.sum(), 6) and np.isclose(whole.move.sum(), len(symbols) - 6)
    assert all(map(np.allclose, hmm.expected_counts(symbols, first, model, 64), whole))


def test_language_model_base_counts_and_held_out_gain(spark, docs, texts):
    rows = by_id(hmm.score_texts(docs, F.col("doc_id") % 7 == 2, rounds=1))
    expected = ref.unigram_scores(texts, [i % 7 == 2 for i in range(len(texts))])
    for i, (n_tokens, n_known, total, base) in enumerate(expected):
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, total) and r.base_score == pytest.approx(base)
    rng = random.Random(1)
    languages = [[f"{a}{i}" for i in range(40)] for a in "xyz"]  # texts that keep to one of three vocabularies
    made = [(i, " ".join(rng.choices(languages[i % 3], k=80))) for i in range(120)]
    scored = hmm.score_texts(spark.createDataFrame(made, "doc_id long, text string"), F.col("doc_id") % 5 == 0).where("held_out")
    base, score = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.9 * base


def test_language_model_without_training_texts(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in hmm.score_texts(rows, F.lit(True), rounds=1).collect())
    assert found == [(1, 3, 0, 0, pytest.approx(0)), (2, 1, 0, 0, pytest.approx(0))]


def test_language_model_learns_states_of_rare_words(spark):
    """Words beyond the most frequent ones, alike in number, tell by state which words follow."""
    rng = random.Random(2)
    topics = [[f"{a}{i}" for i in range(6000)] for a in "xy"]
    made = [(i, " ".join(rng.choices(topics[i % 2], k=400))) for i in range(400)]
    common = " ".join(f"c{i} " * 60 for i in range(8200))  # fills the ranks of the most frequent words
    rows = spark.createDataFrame([*made, (401, common)], "doc_id long, text string")
    for block in (hmm.BLOCK, 20000):
        scored = hmm.score_texts(rows, F.col("doc_id") % 5 == 0, block=block).where("held_out")
        base, score, tokens = scored.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
        assert (score - base) / tokens > 0.15  # two topics of equal size: log10(2) = 0.3 at most


def test_merkle_roots_and_branches(spark):
    pairs = [("a. b\nc\n\nd", "a. b\nc\n\nd"), ("a. b\nc\n\nd", "a. b\nX\n\nd"), (None, ""), ("a b", "a\nb"), ("a\nb", "a\n\nb"), ("x", "y")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "doc_id long, a string, b string")
    trees = rows.select("doc_id", merkle.tree(F.col("a")).alias("a"), merkle.tree(F.col("b")).alias("b"))
    a, b = (merkle.fingerprint(F.col(x)) for x in "ab")
    found = trees.select("doc_id", (a == b).alias("same"), merkle.likeness(a, b).alias("near"), merkle.edited_paragraphs(F.col("a"), F.col("b")).alias("edited"))
    found = by_id(found)
    assert [found[i].same for i in range(6)] == [True, False, True, False, False, False]
    assert found[1].near == pytest.approx(2 / 3)  # two of three pieces
    assert (found[0].near, found[2].near, found[5].near) == (1.0, 1.0, 0.0) and found[1].edited == [1] and found[0].edited == []


def test_likeness_tells_an_edited_end_from_another_text(spark):
    """Texts with and without punctuation, of repeated words, and of signs alone; made up for the test."""
    rng = random.Random(9)
    prose = [" ".join(rng.choices([w.strip(".,") for w in VOCABULARY], k=n)) for n in (40, 300, 6000)]
    texts = [*prose, "same same " * 300, "#*%|" * 200, *(sentence(rng, n) for n in (60, 3000))]
    other = " ".join(f"{rng.random()}" for _ in range(3000))
    rows = [(i, t, t[: len(t) - len(t) // 3] + other[: len(t) // 3], other) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    a, b, c = (merkle.fingerprint(merkle.tree(F.col(x))) for x in ("text", "edited", "other"))
    for r in df.select("doc_id", merkle.likeness(a, b).alias("edited"), merkle.likeness(a, c).alias("other")).collect():
        assert r.other < 0.05 and r.edited > (0.45 if r.doc_id not in (3, 4) else 0.1), r


def test_operators_return_empty_results_for_empty_tables(spark, docs):
    none, (_, labels) = docs.limit(0), labelled(spark)
    results = [
        packing.pack(none, tokenizer_spec()), mixing.mix_sources(none)[0], licenses.scan(none), simhash.drop_near_copies(none),
        substrings.drop_repeats(none), quality.judge(none, labels), resampling.resample(none, labels),
        hmm.score_texts(none, F.lit(False), rounds=1), merkle.fingerprints(none),
        chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"), tokenizer_spec()),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    good, labels = labelled(spark)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents = good.select("*", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == documents.columns
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} and all(r.doc_id % 4 for r in packed)
