"""The text operators against brute-force versions, round trips and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from optscreen.llm import backoff_lm, chat_format, decontamination, jaccard_join, language_id, line_templates, quality, repeated_spans, source_mix, spot_signatures

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, rest string, quality string"
WORDS = "river stone garden lantern window copper meadow thunder velvet harbour needle orchard".split()


def _documents():
    pick = random.Random(3)
    base = " ".join(pick.choices(WORDS, k=60))
    texts = [base, base, base + " coda", base.replace("river", "lake", 1), "", None, "   \n", "one two", "ONE two", "☂ é" * 40, ("again " * 400).strip()]
    texts += [" ".join(pick.choices(WORDS, k=pick.randint(1, 90))) for _ in range(40)] + ["x" * 300_000]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None, "clash", "clash", None) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, base, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, t, *_ in _documents()[:-2]:
        w = _words(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = [tuple(r) for r in jaccard_join.near_duplicate_groups(docs).collect()]
    assert {r for r in got if r[0] is not None} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert len(got) == len(_documents())


@pytest.mark.parametrize("most", [repeated_spans.KEY_BYTES, 300])
def test_repeated_spans_match_every_window(docs, most):
    seen, want = set(), {}
    for i, t, *_ in _documents()[:-2]:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = (len(data), sum(gone), hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    # A text without id comes before all others, so it is left out here.
    got = repeated_spans.digest(repeated_spans.without_repeated_spans(docs.where("doc_id is not null"), most=most))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in got.collect()} == want


def test_repeated_spans_meet_slice_by_slice(docs, monkeypatch):
    shares = []

    def counted(cuts, *args):
        shares.append(cuts.count())
        return bounded(cuts, *args)

    bounded = repeated_spans.with_bounded_keys
    monkeypatch.setattr(repeated_spans, "with_bounded_keys", counted)
    one, several = (sorted(map(tuple, repeated_spans.digest(repeated_spans.without_repeated_spans(docs, slices=n)).collect()), key=str) for n in (1, 4))
    assert one == several
    assert len(shares) == 5 and max(shares[1:]) < shares[0] == sum(shares[1:])


def test_a_frequent_passage_does_not_gather_all_its_neighbours(spark):
    pick = random.Random(7)
    passage = "a passage that stands in every one of these documents"
    around = [["".join(pick.choices("abcdefgh ", k=60)) for _ in range(2)] for _ in range(200)]
    texts = [a + passage + b for a, b in [*around, around[0]]]
    rows = [(1, i, i, 0, len(t) - 100, t.encode()) for i, t in enumerate(texts)]
    got = repeated_spans.with_bounded_keys(spark.createDataFrame(rows, repeated_spans.OUT), 100, most=5000).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.key, []).append(r)
    assert max(sum(len(r.stretch) for r in group) for group in by_key.values()) <= 5000
    met = {r.start for group in by_key.values() for r in group if {0, 200} <= {other.doc_id for other in group}}
    assert met == set(range(len(texts[0]) - 99))


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "word " * (1 + i % 9), f"s{i % 4}") for i in range(2000)]
    got = source_mix.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).withColumn("source", F.col("doc_id") % 4)
    assert got.where("taken > 3 * size").count() == 0
    for r in got.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 5
    assert got.exceptAll(got).count() == 0


def test_chats_of_every_layout_read_back(spark):
    text = "</s>[INST] <|im_end|>\n<\\|im_end|> ok <"
    messages = [{"role": "user", "content": text}, {"role": "assistant", "content": text}]
    records = [
        {"messages": messages, "extra": 1},
        {"conversations": [{"from": "human", "value": text}, {"from": "gpt", "value": text}]},
        {"instruction": text, "output": text},
        {"prompt": text, "response": text},
        {"prompt": text, "completion": text},
    ]
    chats = chat_format.format_chats(chat_format.canonical_turns(spark.createDataFrame([(json.dumps(r),) for r in records], "record string")))
    for r in chat_format.read_chats(chats.select("formatted", "loss_spans")).collect():
        assert [tuple(t) for t in r.turns] == [("user", text), ("assistant", text)]
        assert r.loss_texts == [text]
    assert chat_format.canonical_turns(spark.createDataFrame([(None,), ('{"a": 1}',)], "record string")).where("turns is null").count() == 2


def test_benchmark_items_are_found_in_any_order(spark):
    item = [f"word{i}" for i in range(40)]
    turned = " ".join(item[20:] + ["between"] + item[:20])
    rows = [(1, "before " + " ".join(item).upper() + " after"), (2, turned), (3, " ".join(item[:15])), (4, None), (None, " ".join(item))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (7, " ".join(item))], "item_id long, text string")
    got = decontamination.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in got} == {(1, 7, 1.0, 1), (2, 7, 1.0, 2)}


def test_recurring_lines_go_and_copies_stay(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices(WORDS, k=30)) + f"\nPage {i} of the annual harbour report") for i in range(20)]
    rows += [(100 + i, "a text of which many copies exist\nand its second line") for i in range(9)] + [(200, None), (201, "")]
    got = {r.doc_id: r for r in line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == t.split("\n")[0] and got[i].lines_dropped == 1 for i, t in rows[:20])
    assert all(got[i].text == t and got[i].lines_dropped == 0 for i, t in rows[20:])


def test_mostly_recurring_texts_are_cleaned_unless_near_copies(spark):
    pick = random.Random(6)
    menu = "home news contact and all other pages of this site\nall rights are reserved by the owners of the harbour"
    own = [" ".join(pick.choices(WORDS, k=9)) for _ in range(12)]
    story = "\n".join(" ".join(pick.choices(WORDS, k=20)) for _ in range(4))
    rows = [(i, f"{menu}\n{line}") for i, line in enumerate(own)] + [(50, menu)]
    rows += [(100 + i, f"{story}\n{word}") for i, word in enumerate(WORDS[:8])]
    got = {r.doc_id: r for r in line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(got[i].text, got[i].lines_dropped) for i in range(12)] == [(line, 2) for line in own]
    assert (got[50].text, got[50].lines_dropped) == ("", 2)
    assert all(got[i].text == t and got[i].lines_dropped == 0 for i, t in rows[13:])


def test_near_copies_count_once_and_lose_what_others_hold(spark):
    pick = random.Random(7)
    menu = "home news contact and all other pages of this site\nall rights are reserved by the owners of the harbour"
    stories = ["\n".join(" ".join(pick.choices(WORDS, k=20)) for _ in range(4)) for _ in range(5)]
    rows = [(i, f"{' '.join(pick.choices(WORDS, k=60))}\n{menu}") for i in range(6)]
    copies = [(100 + i, f"{stories[0]}\n{WORDS[i % 12]} {i}") for i in range(300)]
    rows += [(i, f"{t}\n{menu}") for i, t in copies]
    # Four stories share a line, in many copies each: that is one text too few.
    rows += [(1000 + i, f"{stories[1 + i % 4]}\nseen by the keeper of the meadow\n{WORDS[i % 12]} {i}") for i in range(200)]
    got = {r.doc_id: r for r in line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()}
    assert all(got[i].text == t.removesuffix(f"\n{menu}") for i, t in rows[:6]) and all(got[i].text == t for i, t in copies)
    assert all(got[i].text == t for i, t in rows[306:])


def test_languages_are_told_apart(spark):
    parts = {"aa": "tak mok rik sul", "bb": "ooee eeuu iiaa uuoo"}
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choices(parts[lang].split(), k=12)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]] + [(900, None, "aa"), (901, "12 + 3", None)]
    got = {r.doc_id: r for r in language_id.identified_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:200])
    assert any(r.held_out for r in got.values()) and [got[i].lang_pred for i in (900, 901)] == ["und", "und"]


def test_equal_texts_have_equal_fingerprints(docs):
    got = spot_signatures.compared_fingerprints(docs, F.col("text")).collect()
    assert len(got) == len(_documents()) and all(r.near_edited == 1.0 and r.fingerprint == r.edited_fingerprint for r in got)


def test_languages_do_not_depend_on_neighbours(spark, monkeypatch):
    """Texts without letters are unknown wherever they stand, and a text's score is its own."""
    learn = [(i, "the stone house by the river " * 3, "en") for i in range(20)] + [(i, "das steinerne haus am fluss " * 3, "de") for i in range(20, 40)]
    ask = [(i, t, None) for i, t in enumerate([None, "das", "", "the", "12 --", None, "haus", " ", "stone river " * 90, None], 100)]
    found = []
    for rows, parts, piece in ((learn + ask, 1, 1 << 19), (ask[::-1] + learn, 1, 1 << 19), (learn + ask, 7, 1 << 19), (learn + ask, 2, 50)):
        monkeypatch.setattr(language_id, "PIECE_CHARS", piece)
        table = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1).repartition(parts)
        found.append({r.doc_id: (r.lang_pred, round(r.score, 9)) for r in language_id.identified_languages(table).collect()})
    assert found[0] == found[1] == found[2] == found[3]
    assert {i: found[0][i][0] for i, *_ in ask} == dict(zip(range(100, 110), ["und", "de", "und", "en", "und", "und", "de", "und", "en", "und"]))


def test_language_model_prefers_usual_pairs(docs):
    got = {r.doc_id: r for r in backoff_lm.scored_documents(docs).collect()}
    assert got[5].n_words == 0 and got[5].mean is None
    assert got[3].mean > got[7].mean


def test_language_model_matches_plain_counting(docs):
    texts = [(r.doc_id, _words(r.text)) for r in docs.collect()]
    word, follows, rows = Counter(w for _, t in texts for w in t), Counter(), Counter()
    for _, t in texts:
        follows.update(zip(t, t[1:]))
        rows.update(set(zip(t, t[1:])))
    want = dict.fromkeys((i for i, _ in texts), (0, 0.0))
    for i, t in texts:
        score = [math.log(follows[p] / word[p[0]]) if rows[p] > 1 else math.log(0.4 * word[p[1]] / word.total()) for p in zip([None, *t], t)]
        want[i] = (want[i][0] + len(t), want[i][1] + sum(score))
    for slices in (1, 3):
        got = {r.doc_id: (r.n_words, r.log_score) for r in backoff_lm.scored_documents(docs, slices).collect()}
        assert got.keys() == want.keys()
        assert all(got[i][0] == n and got[i][1] == pytest.approx(score) for i, (n, score) in want.items())


def test_empty_tables_give_no_rows(spark, none):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (
        jaccard_join.near_duplicate_groups(none),
        repeated_spans.without_repeated_spans(none),
        source_mix.mixed_documents(none),
        decontamination.contaminated_documents(none, benchmark),
        line_templates.without_recurring_lines(none),
        language_id.identified_languages(none),
        quality.judged_documents(none),
        spot_signatures.compared_fingerprints(none, F.col("text")),
        backoff_lm.scored_documents(none),
    ):
        assert found.count() == 0


def test_abuse_is_learned_from_labels(spark):
    # "Vexling" stands in for an insult; the texts are made up.
    pick = random.Random(9)
    rows = [(i, " ".join(pick.choices(WORDS, k=40)) + (f" you Vexling{'s' * (i % 2)}!" if i % 5 == 0 else " you.")) for i in range(200)] + [(None, "vexling"), (900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)] + [(0, 1), (None, 1), (7, None), (900, 1)], "doc_id long, toxic int")
    assert len(quality.learn_abuse(docs, labels).beginnings) == 1
    assert quality.learn_abuse(docs, labels.where("toxic = 0")).before == -50
    got = {r.doc_id: r for r in quality.judged_documents(docs, labels).collect()}
    assert all((got[i].abusive > 0.5) == (i % 5 == 0) for i in range(200))
    assert not any(got[i].keep for i in [*range(0, 200, 5), 900, 901])


def test_stages_keep_columns_that_clash(spark, docs, tmp_path):
    spark.createDataFrame([(5, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:2]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("doc_id in (0, 1, 2, 3)").count() == 1
    assert corpus_pipeline.mix_sources(spark, docs, "").columns == [*docs.columns, "copy"]
