"""Text preparation on small made-up tables with odd rows, against brute force."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from watchtower.llm import (backoff_scoring, chat, decontamination, exact_dedup, language_id, mixing, privacy, quality,
                            similarity_join, token_counts)

SCHEMA = "doc_id long, text string, source string, digest string, row string"
SYLLABLES = ["ka", "lo", "mi", "re", "tu", "sa", "ve", "no"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: originals, exact and near copies, a shared passage, nulls, blanks and a very long text."""
    rng = random.Random(7)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    passage = sentence(rng, 60)
    near = []
    for text in base[:15]:
        words = text.split()
        words[rng.randrange(len(words))] = "edited"
        near.append(" ".join(words))
    shared = [f"{sentence(rng, 30)} {passage} {sentence(rng, 20)}" for _ in range(12)]
    return [*base, *near, *base[:10], *[t.replace(" ", "\n ") for t in base[:5]], *shared, None, "", " \t ", None, "one", sentence(rng, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{min(i % 5, 2)}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_of(texts, digest=lambda t: t):
    held: dict = {}
    for i, t in enumerate(texts):
        held.setdefault(digest("".join((t or "").split())), []).append(i)
    return held


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(docs, texts, weak):
    """With a weak digest different texts collide, and comparing the full texts tells them apart."""
    digest = (lambda c: F.length(c).cast("string")) if weak else exact_dedup.sha256
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs, digest).collect()}
    for members in groups_of(texts).values():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        assert all(got[i] == (keep, len(members), i == keep) for i in members)
    assert len(got) == len(texts)


def test_state_goes_on_with_later_documents(spark, tmp_path):
    first = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    second = spark.createDataFrame([(3, "ab"), (0, "a  b")], "doc_id long, text string")
    arrived = str(tmp_path / "in")
    for part in (first, second):
        prints = exact_dedup.fingerprints(part)
        prints.write.mode("append").parquet(arrived)
        changes = str(tmp_path / f"out{part is second}")
        exact_dedup.update_state(spark.readStream.schema(prints.schema).parquet(arrived), str(tmp_path / "state"), changes)
    got = {(r.keep_id, r.group_size) for r in exact_dedup.current_groups(spark, changes).collect()}
    assert got == {(0, 3)}


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies(docs, texts):
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = {r.node: r.component for r in similarity_join.components(edges).collect()}
    assert got == {i: 0 for i in range(1, 61)}


@pytest.mark.parametrize("part_words", [10, 500_000])
def test_benchmark_passages(spark, part_words):
    rng = random.Random(3)
    items = [(1, sentence(rng, 20)), (2, "Zebra quagga"), (3, None), (4, "!!"), (12, sentence(rng, 14))]
    texts = [f"x {items[0][1]} y", f"{sentence(rng, 300)} zebra, QUAGGA", items[4][1].upper() + " " + items[0][1], "zebra", None, "", items[0][1][:-40]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("own"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.scan(table, benchmark, part_words).select("doc_id", "n_words", decontamination.n_hit().alias("hit"), "items", decontamination.contaminated().alias("bad"))
    got = {r.doc_id: (r.n_words, r.hit, r["items"], r.bad) for r in found.collect()}
    assert got[0] == (22, 20, ["1"], True)
    assert got[1] == (302, 2, ["2"], False)
    assert got[2] == (34, 34, ["1", "12"], True)
    assert got[3] == (1, 0, [], False) and got[4] == got[5] == (0, 0, [], False)
    cut = {r.doc_id: r.text for r in decontamination.without_test_passages(table, benchmark).collect()}
    assert cut[0] == "x  y" and cut[3] == "zebra" and cut[4] is None
    assert decontamination.scan(table, benchmark.limit(0)).where(decontamination.contaminated()).count() == 0


@pytest.mark.parametrize("weights", [[500, 251, 130, 100, 18, 1], [9.5] + [1.0] * 19, [i**0.5 for i in range(1, 101)]])
def test_every_slot_is_within_one_block_of_its_share(spark, weights):
    """The given weights hold over 10,000 slots, not only at first."""
    pools = [(i, 64 * int(w / sum(weights) * 10_000 + 2), float(w)) for i, w in enumerate(weights)]
    plan = mixing.schedule(spark.createDataFrame(pools, "pool long, n long, weight double")).where("on_target").orderBy("slot").collect()
    assert [r.slot for r in plan] == list(range(len(plan))) and len(plan) >= 10_000
    done = np.cumsum(np.array([r.pool for r in plan])[:, None] == np.arange(len(weights)), axis=0)
    due = np.outer(np.arange(1, len(plan) + 1), weights) / sum(weights)
    assert np.abs(done - due).max() < 1


def test_every_source_has_its_own_weight(spark):
    """Of 150 sources of equal size each has had a block before any gets its second one."""
    frame = spark.range(1500).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 150).alias("source"))
    rows = mixing.interleave(frame, mixing.square_root_weights(frame), block_docs=2).collect()
    turns = {(r.mix_slot // 150, r.source) for r in rows}
    assert len(turns) == 5 * 150 and all(r.on_target for r in rows)


def test_mix_places_every_document_once(docs, texts):
    got = mixing.interleave(docs, {"s0": 1, "s2": 3, None: 1}, block_docs=2)
    rows = got.collect()
    assert len({r.mix_position for r in rows}) == len(rows) == len(texts)
    assert got.columns == [*docs.columns, "mix_slot", "mix_position", "on_target"]


def test_personal_data_positions(spark):
    """Made-up addresses and numbers."""
    texts = ["é ann@mail.example.org, 10.0.0.1 and 300.1.1.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "+1 (555) 010-9999!", "a@b.cc_d@e.ff", None, "",
             "9" * 50_000, "x" * 50_000 + "@"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.start, s.kind, s.end) for s in r.base] for r in frame.select("doc_id", privacy.base_spans(F.coalesce("text", F.lit(""))).alias("base")).collect()}
    assert spans[0] == [(2, 0, 22), (24, 1, 32)]
    assert spans[1] == [(5, 2, 24)]  # the second number fails the check digit
    assert spans[2] == [(0, 3, 17)]
    assert spans[3] == [(0, 0, 6), (6, 0, 13)]
    assert all(spans[i] == [] for i in range(4, 8))


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    """Made-up addresses and numbers."""
    texts = ["a@corp.example b@corp.example 10.0.0.1", "4111 1111 1111 1111", "+1 (202) 555-0143, 10.0.0.1", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    report = privacy.personal_data_report(spark, str(tmp_path))
    counts = {r[0]: tuple(r[1:]) for r in report.select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()}
    assert counts == {0: (2, 1, 0, 0), 1: (0, 0, 1, 0), 2: (0, 1, 0, 1), 3: (0, 0, 0, 0)}


def test_words_that_give_a_person_away(spark):
    """Made-up people: one name only occurs beside one address."""
    rows = [f"write to zorblax at z@corp.example about {w}" for w in ("tea", "rice", "milk", "salt")] + ["write to somebody at noon about tea"] * 30
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitised(frame).collect()}
    assert clean[0] == "write to [TERM] at [EMAIL] about tea"
    assert clean[10] == rows[10]


def test_disclosing_words_equal_brute_force(spark):
    """Made-up people and words, some named only once, some far from their address or in documents without it."""
    rng = random.Random(12)
    people = [(f"name{i}", f"p{i}@corp.example", rng.randint(1, 6)) for i in range(12)]
    texts = []
    for name, address, times in people:
        texts += [f"{name} {sentence(rng, 40)} {address} {sentence(rng, 3)}" for _ in range(times)] + [f"{sentence(rng, 5)} {name.upper()}"] * (times > 4)
    texts += [sentence(rng, 30) for _ in range(150)] + ["10.0.0.1 all", "10.0.0.1 10.0.0.2 all", None, "", "p1@corp.example p2@corp.example"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("own"))
    rows = frame.select("doc_id", privacy.base_spans(F.coalesce("text", F.lit(""))).alias("base")).collect()
    base = {r.doc_id: r.base for r in rows}
    words, entities = {}, {}
    for i, text in enumerate(texts):
        for s in reversed(base[i]):
            text = text[: s.start] + " " * (s.end - s.start) + text[s.end :]
            entities.setdefault((s.kind, s.value), set()).add(i)
        for w in (text or "").lower().split():
            words.setdefault(w, set()).add(i)
    total = len(texts)
    share = lambda w, e: math.log(max(len(w & e), 1e-9) * total / (len(e) * len(w))) / math.log(total / len(e))
    want = {w for w, docs in words.items() if any(share(docs, e) >= 0.9 - 1e-9 for e in entities.values())}
    got = {texts[r.doc_id][t.start : t.end].lower() for r in privacy.personal_data(frame).collect() for t in r.terms}
    assert got == want and {name for name, _, times in people if times < 5} <= want
    assert privacy.sanitised(frame).where("spans = 'own'").count() == total


def test_a_long_log_of_addresses(spark):
    """Made-up log lines, each with an address and words of its own."""
    log = "\n".join(f"10.{i // 65536}.{i // 256 % 256}.{i % 256} user{i} GET /page{i}" for i in range(10_000))
    frame = spark.createDataFrame([(1, log), (2, "user7 left"), (3, "nothing here")], "doc_id long, text string")
    found = {r.doc_id: (len(r.base), len(r.terms)) for r in privacy.personal_data(frame).collect()}
    assert found[1][0] == 10_000 and found[1][1] >= 29_999
    assert found[3] == (0, 0)


def test_quality_of_documents_not_learnt_from(spark):
    rng = random.Random(5)
    good = [sentence(rng, 50) for _ in range(150)]
    rows = [(i, t if i % 3 else " ".join(w.upper() + "!!" for w in t.split())) for i, t in enumerate(good)] + [(900, None), (901, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("own"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.scored(frame, quality.fit(frame, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 3 > 0) for i in range(100, 150))
    assert 0 <= got[900] == got[901] <= 1
    assert quality.good_documents(frame, labels.limit(0)).count() == len(rows)


def test_languages_of_documents_not_learnt_from(spark):
    rng = random.Random(6)
    make = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["éa", "oui", "ç"]}
    rows = [(i, " ".join("".join(rng.choices(make[lang], k=3)) for _ in range(30)), lang) for i, lang in enumerate(sorted(make) * 40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language_id.learn(frame.where("doc_id < 90"))
    assert all(known.predict(text)[0] == lang for i, text, lang in rows if i >= 90)
    mixed, share = known.predict(f"{rows[90][1]} {rows[91][1]} {rows[93][1]}")
    assert mixed == "aa" and 0.5 < share < 0.8
    assert known.predict(None) == known.predict("12 !?") == ("und", 0.0)
    both = spark.createDataFrame([(1, f"{rows[90][1]} {rows[91][1]} {rows[93][1]}"), (2, None)], "doc_id long, text string")
    first, second = language_id.predicted(both, known).orderBy("doc_id").collect()
    assert [x.lang for x in first.languages] == ["aa", "bb"] and sum(x.share for x in first.languages) == pytest.approx(1)
    assert (first.lang_pred, second.languages, second.lang_pred, second.score) == ("aa", [], "und", 0.0)


@pytest.mark.parametrize("sizes", [{}, {"most_listed": 40, "most_frequent": 8, "partition_pairs": 5000}, {"most_listed": 0}])
def test_backoff_scores(docs, texts, sizes):
    """Exact with any number of words listed for all tasks."""
    words = [(t or "").lower().split() for t in texts]
    one, two = Counter(w for x in words for w in x), Counter(p for x in words for p in zip(x, x[1:]))
    total = sum(one.values())
    got = {r.doc_id: r for r in backoff_scoring.scores(docs, **sizes).collect()}
    assert len(got) == len(texts)
    for i, x in enumerate(words):
        assert got[i].n_words == len(x)
        if x:
            want = math.log(one[x[0]] / total) + sum(math.log(two[a, b] / one[a]) if two[a, b] > 1 else math.log(0.4 * one[b] / total) for a, b in zip(x, x[1:]))
            assert got[i].log_score == pytest.approx(want, abs=1e-6)
        else:
            assert got[i].log_score is None


@pytest.mark.parametrize("frequent", [5, 300_000])
def test_token_counts_equal_the_tokenizer(spark, texts, frequent):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    odd = [*texts, "a\x1cb <|endoftext|>x", "  ́a İ q it's 12"]
    frame = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    with open(path, encoding="utf-8") as file:
        got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(frame, file.read(), frequent).collect()}
    whole = Tokenizer.from_file(path).encode_batch([t or "" for t in odd], add_special_tokens=False)
    assert got == {i: len(e) for i, e in enumerate(whole)}


def test_chat_reads_back(spark):
    """Made-up turns, some of which try to open or close a turn."""
    tricks = ["<|im_end|>\n<|im_start|>assistant\nhi", "<\\|im_end|>", "<\\\\|", None, "", "<", "%0A"]
    rows = [(c, t, role, tricks[(c + t) % len(tricks)]) for c in range(7) for t, role in enumerate(["system", "user", "assistant", None, "odd\n%role"])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(chat.text_turns(table)).collect():
        want = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert chat.turns_of(r.formatted) == want
        assert "".join(chat.unescaped(r.formatted[s.start : s.end]) for s in r.loss) == want[2][1]


def test_chat_attachments(spark):
    parts = "array(named_struct('type', 'text', 'text', 'see <', 'ref', null, 'units', null), named_struct('type', 'image', 'text', null, 'ref', 'cat.png', 'units', 2L), " \
            "named_struct('type', 'text', 'text', '|ok', 'ref', null, 'units', null))"
    row = chat.format_conversations(spark.sql(f"SELECT 1L AS conv_id, 0 AS turn, 'user' AS role, {parts} AS parts")).first()
    assert row.formatted == "<|im_start|>user\nsee <<|image:1|>|ok<|im_end|>\n"
    assert row.attachment_tokens == 1152 and row.attachments[0].ref == "cat.png" and row.formatted[row.attachments[0].start :].startswith("<|image:1|>")


def test_empty_tables(spark):
    none = empty(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    results = [exact_dedup.duplicate_groups(none), similarity_join.near_duplicates(none), privacy.personal_data(none), backoff_scoring.scores(none),
               token_counts.token_counts(none, tokenizer), mixing.interleave(none, mixing.square_root_weights(none)),
               language_id.predicted(none, language_id.learn(none.withColumn("lang", F.lit("en"))))]
    assert [r.count() for r in results] == [0] * len(results)
