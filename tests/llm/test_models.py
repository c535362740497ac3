"""Models on text, chat formatting and source mixing: exact recursions, round trips and laws."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pyarrow as pa

from newsframe.llm.chat import conversation_digests, format_turns, read_turn
from newsframe.llm.language import NO_LANGUAGE, LanguageFilters, identify_languages
from newsframe.llm.markov import HiddenMarkov, count_tokens, frequent_words, score_texts, tokens
from newsframe.llm.mixing import mix_sources, pfair_slots, whole_parts
from newsframe.llm.quality import SubwordClassifier, score_quality
from newsframe.llm.samples import labelled_sample

SCHEMA = "doc_id bigint, text string"


def _plain_forward(model: HiddenMarkov, symbols: np.ndarray) -> float:
    vector, total = model.start * model.emit[:, symbols[0]], 0.0
    for s in symbols[1:]:
        total += math.log(vector.sum())
        vector = vector / vector.sum() @ model.move * model.emit[:, s]
    return total + math.log(vector.sum())


def test_likelihood_is_exact_and_training_raises_it():
    hashes, bounds = tokens(pa.array(["a b a c d " * 40, "b b", "", None, "x y z a " * 100]))
    words, counts = np.unique(hashes, return_counts=True)
    model = HiddenMarkov.initial(words[:4], counts[:4], int(counts[4:].sum()), 3)
    before = model.log_likelihood(hashes, bounds).sum()
    for _ in range(5):
        model = model.updated(model.expected_counts(hashes, bounds))
    exact = [_plain_forward(model, model.symbols(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert np.allclose(model.log_likelihood(hashes, bounds), exact)
    assert sum(exact) > before


def test_single_word_scores_follow_the_counts(spark):
    rows = [(1, "A b b"), (1, "A b b"), (2, None), (None, "new a")]
    training = spark.createDataFrame(rows[:3], SCHEMA)
    count = {"a": 2, "b": 4, None: 3}
    n, v = 9, 3
    for r in score_texts(spark.createDataFrame(rows, SCHEMA), training).collect():
        said = {1: ["a", "b", "b", None], 2: [None], None: ["new", "a", None]}[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(said), sum(w in count for w in said), n)
        assert math.isclose(r.base_score, sum(math.log10((count.get(w, 0) + 1) / (n + v + 1)) for w in said))
        assert r.score < 0


def test_texts_are_scored_after_learning_from_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], SCHEMA)
    for training in (docs.limit(0), docs.where("text IS NULL"), spark.createDataFrame([(3, ""), (4, None)], SCHEMA)):
        scores = {r.doc_id: (r.n_tokens, r.score) for r in score_texts(docs, training).collect()}
        assert scores[1][0] == 3 and scores[2][0] == 1 and all(math.isfinite(s) for _, s in scores.values())


def test_words_of_one_frequency_are_taken_together(spark):
    counted = count_tokens(spark.createDataFrame([(1, "a " * 40 + "b " * 20 + "c d e f")], SCHEMA), 4)
    sizes = {limit: sorted(frequent_words(counted, limit)[1].tolist()) for limit in (0, 1, 2, 3, 6, 7, 99)}
    everything = [1, 1, 1, 1, 1, 20, 40]  # the end of the text is a token
    assert sizes == {0: [], 1: [40], 2: [20, 40], 3: [20, 40], 6: [20, 40], 7: everything, 99: everything}


def _sentences(words: str, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(words.split(), k=30)) for _ in range(n)]


def test_languages_of_texts_not_learnt_from(spark):
    one, two = "the house stands near an old river bridge", "der alte Fluss fließt unter einer Brücke hindurch"
    filters = LanguageFilters.fit(pa.array(_sentences(one, 40, 1) + _sentences(two, 40, 2)), ["en"] * 40 + ["de"] * 40)
    rows = [(1, _sentences(one, 1, 3)[0]), (2, _sentences(two, 1, 4)[0]), (3, None), (4, ""), (5, "12 34 !?")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, SCHEMA), filters).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", NO_LANGUAGE, NO_LANGUAGE, NO_LANGUAGE]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_quality_of_texts_not_learnt_from(spark):
    good, bad = "clear plain words about rivers and bridges", "win$$$ cash### now*** click%%% here&&&"
    model = SubwordClassifier.fit(pa.array(_sentences(good, 60, 1) + _sentences(bad, 60, 2)), [1] * 60 + [0] * 60)
    rows = [(1, _sentences(good, 1, 3)[0]), (2, _sentences(bad, 1, 4)[0]), (3, None)]
    got = {r.doc_id: r for r in score_quality(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert (got[1].predicted, got[2].predicted) == (1, 0) and 0 < got[3].score < 1


def test_samples_are_balanced_and_bounded(spark):
    rows = [(i, f"text {i}", "common" if i % 20 else "rare") for i in range(4000)] + [(7, "again", "common")] * 500 + [(None, "no key", "rare"), (9, None, "rare")]
    docs = spark.createDataFrame(rows, SCHEMA + ", label string")
    texts, labels = labelled_sample(docs, "label", 600)
    assert labels.count("rare") == 200 and labels.count("common") == 300 and len(texts) == len(labels)
    assert labelled_sample(docs.repartition(7), "label", 600)[0].equals(texts)
    assert len(labelled_sample(docs.limit(0), "label", 600)[0]) == 0


def test_no_label_and_no_long_text_is_missed(spark):
    rows = [(i, "x", str(i % 700)) for i in range(7000)] + [(7, "again", "one key")] * 3000 + [(9000, "ab" * 90_000, "long")]
    texts, labels = labelled_sample(spark.createDataFrame(rows, SCHEMA + ", label string"), "label", 1500)
    assert set(labels) == {*map(str, range(700)), "one key", "long"} and len(labels) <= 1500
    assert len(texts[labels.index("long")].as_py()) == 100_000


def test_conversations_are_read_back_exactly(spark):
    # Made-up turns with the control strings of chat templates in them.
    rows = [(1, 1, "assistant", "</s>[INST] <|im_end|>\n<\\|im_start|>"), (1, 0, "user", "é\n[\\/INST] <"), (2, 0, None, None), (None, 0, "a\nb\\", "|x"), (2, 1, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    formatted = format_turns(turns)
    for r in formatted.collect():
        assert read_turn(r.formatted) == (r.role or "", r.text or "")
    got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    for conv in (1, 2, None):
        own = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)
        said = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(own), len(said), hashlib.sha256(said.encode()).hexdigest())


def test_every_source_stays_within_a_block_of_its_weight():
    parts = whole_parts([5, 1, 1, 0.01, 3.3], 200)
    order = {slot: i for i, slots in enumerate(pfair_slots(parts)) for slot in slots}
    assert sum(parts) == 200 == len(order)
    done = [0] * len(parts)
    for slot in range(200):
        done[order[slot]] += 1
        assert all(abs(d - (slot + 1) * p / 200) < 1 for d, p in zip(done, parts, strict=True))


def test_weights_hold_over_a_long_sequence(spark):
    weights = {"a": 0.9, "b": 0.05, "c": 0.05}
    rows = [(i, "abc"[max(0, i % 20 - 17)]) for i in range(4000)]
    placed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string"), weights, block_rows=1).collect()
    done = dict.fromkeys(weights, 0)
    for n, row in enumerate(sorted(placed, key=lambda r: r.slot), 1):
        done[row.source] += 1
        assert row.slot == n - 1 and all(abs(done[s] - n * w) < 1.001 for s, w in weights.items())
    assert whole_parts([199.0] + [1.0] * 199, 1000)[0] == 500


def test_every_document_gets_one_place(spark):
    rows = [(i % 90, None if i % 10 == 0 else "hot" if i % 3 else f"s{i % 5}") for i in range(300)]
    placed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string"), block_rows=4, period=20).collect()
    assert len(placed) == len({(r.slot, r.place) for r in placed}) == 300
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, source string")).count() == 0


def test_languages_are_counted_a_few_texts_at_a_time(monkeypatch):
    import tracemalloc

    from newsframe.llm import language

    texts = pa.array(["the news of the day "] * 300_000 + ["les nouvelles du jour "] * 300_000)
    labels = ["en"] * 300_000 + ["fr"] * 300_000
    tracemalloc.start()
    whole = language.LanguageFilters.fit(texts, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 45 << 20
    monkeypatch.setattr(language, "COUNTED_BYTES", 100_000)
    assert (language.LanguageFilters.fit(texts, labels).masks == whole.masks).all()
