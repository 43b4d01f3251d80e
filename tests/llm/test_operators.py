"""Each operator against a plain restatement of what it returns, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import components, pieces
from llm.components import connected_components
from llm.encode import BatchEncoder
from llm.exact_copies import drop_exact_copies, mark_exact_copies
from llm.language_id import UNDETERMINED, LanguageModels, fit_language_models, identify_languages
from llm.mixing import mix_sources, training_order
from llm.packing import pack, plan_sequences, token_pieces
from llm.personal_data import Potentials, find_personal_data, fit_potentials, model_spans, rule_spans
from llm.pieces import code_points, span_hashes
from llm.queries import document_quality
from llm.repeated_text import _anchor_spots, _blocks, _different_blocks, _kinds_of_common_runs, _runs_to_compare, _undecided_strings, remove_repeated_text
from llm.running import running_total
from llm.shingle_join import SKETCH, _across_parts, near_copies, one_of_each_group
from llm.site_quality import fit_classifier, site_quality
from llm.suffix_order import common_prefix, deep_shallow_sort
from llm.token_counts import PrefixCounter, characters_within, prefix_token_counts, tokens_in_first
from llm.vector_links import vector_links

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, digest string"
VOWELS = {"aa": "aeo", "uu": "uiy"}  # two made-up languages


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(rng: random.Random, n: int, lang: str = "aa") -> str:
    return " ".join("".join(rng.choice("bdklmnprst") + rng.choice(VOWELS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Prose, exact and near copies, shared passages, an empty, a null and a very long text."""
    rng = random.Random(5)
    out: list[str | None] = [words(rng, rng.randint(1, 260), "aa" if k % 2 else "uu") for k in range(60)]
    passage = words(rng, 120)
    out += [out[3]] * 4 + [out[7], None, None, "", " \n\t", "12 34 !!", "One", "one", passage]
    out += [f"{words(rng, 30)} {passage} {words(rng, 9)}" for _ in range(6)]
    for _ in range(12):
        copy = out[9].split() if len(out[9].split()) > 60 else passage.split()
        copy[rng.randrange(len(copy))] = "changed"
        out.append(" ".join(copy))
    return [*out, words(rng, 20_000), "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns that clash with names used inside; a null identifier and a row that comes twice."""
    rows = [(k, t, "uu" if k % 2 == 0 and k < 60 else "aa", ["x", "y", None][k % 3], None, "r", "d") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "without a number", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_largest_identifier_of_equal_texts_stays(docs, nothing):
    rows = docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(-1 if r.doc_id is None else r.doc_id)
    found = mark_exact_copies(docs, ["doc_id", "text"]).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    for r in found:
        own = groups[r.row.text or ""]
        assert (-1 if r.keep_id is None else r.keep_id, r.group_size) == (max(own), len(own))
        assert r.text_sha256 == hashlib.sha256((r.row.text or "").encode()).hexdigest()
    assert drop_exact_copies(docs).columns == docs.columns
    assert drop_exact_copies(nothing).count() == 0


def test_sources_meet_their_targets(docs, nothing):
    rows = mix_sources(docs, ["doc_id", "source"]).collect()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.row.source].append(r)
        assert r.taken <= 3 * r["size"] and r.positions == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(sum(r["size"] for r in rows))
    for own in by_source.values():
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs, ["doc_id", "source"]).collect()))
    assert training_order(docs).columns == docs.columns
    assert training_order(nothing).count() == 0


def test_running_total_deals_its_rows_once(spark):
    for key, value in (("spark.sql.adaptive.enabled", "false"), ("spark.sql.autoBroadcastJoinThreshold", "-1")):
        spark.conf.set(key, value)
    try:
        rows = spark.createDataFrame([(k, [None, "a", "b"][k % 3], k % 5, "text") for k in range(300)], "id bigint, source string, size bigint, text string")
        summed = running_total(rows, "source", F.xxhash64("id"), "size", "start", ["id", "size"], 4)
        plan = summed._jdf.queryExecution().executedPlan().toString()
        found = summed.collect()
    finally:
        for key in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"):
            spark.conf.unset(key)
    # The ranges' own sums take three exchanges: by range, by source and by range again.
    assert plan.count("Exchange hashpartitioning") <= 4
    for source in (None, "a", "b"):
        own = sorted((r.start, r.size) for r in found if r.source == source)
        assert len(own) == 100 and all(a[0] + a[1] == b[0] for a, b in zip(own[:-1], own[1:], strict=True)) and own[0][0] == 0


def test_packed_pieces_hold_every_token_once(spark, docs, nothing):
    pieces = token_pieces(docs, tokenizer("byte_bpe_50k.json")).checkpoint()
    packed = pack(spark, pieces).collect()
    assert len(packed) == pieces.count()
    sequences = defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert pack(spark, token_pieces(nothing, tokenizer("byte_bpe_50k.json"))).count() == 0


def test_sequence_plan_uses_each_length_as_often_as_it_occurs():
    rng = np.random.default_rng(2)
    lengths, counts = np.unique(np.clip(rng.lognormal(6, 1, 20_000).astype(int), 1, 2048), return_counts=True)
    used = defaultdict(int)
    plan = plan_sequences(dict(zip(lengths.tolist(), counts.tolist(), strict=True)))
    for own, times in plan:
        assert sum(own) <= 2048
        for length in own:
            used[length] += times
    assert used == dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    assert (lengths * counts).sum() > 0.98 * 2048 * sum(times for _, times in plan)


def test_ids_and_prefix_counts_equal_the_librarys(spark, docs, texts):
    rng = random.Random(1)
    odd = ["<|endoftext|>", "x <|endoftext|>y", "we'll they're o'r 's", "ΑΣ İ ß", "日本　x", *("".join(rng.choice("ab sS'trevmld  \n\t19.,é") for _ in range(12)) for _ in range(300))]
    encoder, counter = BatchEncoder(tokenizer("byte_bpe_50k.json")), PrefixCounter(tokenizer("word_bpe_49k.json"))
    every = odd + [t for t in texts if t]
    for text, ids in zip(every, encoder.encode(every), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    size = lambda text: len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    for text, steps in zip(every, counter.steps(every), strict=True):
        assert steps.sum(dtype=np.int64) == size(text)
    for text in odd[2:60]:
        normal = counter.normal(text)
        assert np.cumsum(counter.steps([text])[0]).tolist() == [size(normal[: k + 1]) for k in range(len(normal))]
    counted = prefix_token_counts(docs, tokenizer("word_bpe_49k.json"))
    for r in counted.select("text", "n_tokens", tokens_in_first(20).alias("n"), characters_within(10).alias("k")).collect():
        assert r.n == size((r.text or "")[:20]) and size((r.text or "")[: r.k]) <= 10


def test_languages_of_texts_not_learned_from(docs, nothing):
    models = fit_language_models(docs.where("doc_id % 5 <> 0"))
    found = identify_languages(docs, models, ["doc_id", "text", "lang"]).collect()
    assert len(found) == docs.count()
    prose = [r for r in found if r.row.doc_id is not None and r.row.doc_id < 60 and r.row.doc_id % 5 == 0 and len(r.row.text) > 30]
    assert prose and all(r.lang_pred == r.row.lang for r in prose)
    for r in found:
        assert 0 <= r.score <= 1
        assert (r.lang_pred == UNDETERMINED) == (not any(c.isalpha() for c in r.row.text or ""))
    assert fit_language_models(nothing) is None
    assert {r.lang_pred for r in identify_languages(docs, None, ["doc_id"]).collect()} == {UNDETERMINED}


def test_one_mislabelled_text_does_not_set_the_limit():
    bits = np.array([[2.0, 4.0]] * 800 + [[4.0, 2.0]] * 800 + [[7.2, 7.0]])
    models = LanguageModels(["aa", "uu"], [], [], [], [])
    models.calibrate(np.array(["aa"] * 800 + ["uu"] * 800 + ["aa"]), bits)
    assert max(models.most_bits) < 3


def test_mislabelled_texts_leave_rejection_on(spark):
    rng = random.Random(10)
    foreign = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(60))
    rows = [(k, words(rng, 60, "aa" if k % 2 else "uu"), "aa" if k % 2 else "uu") for k in range(1000)]
    rows += [(k, foreign([chr(0x4E00 + 9 * k % 4000 + i) for i in range(9)]), "aa") for k in range(1000, 1016)]  # made-up texts with a wrong label
    models = fit_language_models(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert all(models.predict([foreign("wxqzvjh") for _ in range(50)])[2])
    assert not any(models.predict([words(rng, n, lang) for n in (1, 2, 5, 60) for lang in VOWELS for _ in range(50)])[2])


def test_unconnected_sets_meet_in_one_of_their_lists(spark):
    nodes = {1: range(40), 2: range(40), 3: range(40), 4: [7, 41], 5: [41]}  # 1 and 2 are connected
    sketch = f"struct<{', '.join(f's{k}: bigint' for k in range(SKETCH))}>"
    rows = [(entry, node, 100, (0,) * SKETCH) for node, lists in nodes.items() for entry in lists]
    members = spark.createDataFrame(rows, f"list bigint, node bigint, size bigint, sketch {sketch}")
    parts = spark.createDataFrame([(1, 1), (2, 1)], "node bigint, component bigint")
    assert sorted(map(tuple, _across_parts(members, parts).select("a", "b").collect())) == [(1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (4, 5)]


def test_components_of_similar_shingle_sets(spark, docs, nothing):
    rows = docs.select("doc_id", "text").where("doc_id is not null").collect()
    sets = []
    for r in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets.append(set(zip(*(own[k:] for k in range(5)), strict=False)) if len(own) >= 5 else {tuple(own)} if own else set())
    name = [r.doc_id for r in rows]
    for _ in range(10):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
    wanted = {(r.doc_id, len(s), n) for r, s, n in zip(rows, sets, name, strict=True)}
    found = near_copies(spark, docs).collect()
    assert len(found) == docs.count()
    assert {(r.id, r.n_shingles, r.component_id) for r in found if r.id is not None} == wanted
    assert one_of_each_group(spark, docs).columns == docs.columns
    assert near_copies(spark, nothing).count() == 0


def without_repeated_strings(bodies: list[tuple[int | None, bytes]]) -> set[tuple[int | None, int, bytes]]:
    seen = defaultdict(int)
    for _, body in bodies:
        for x in range(len(body) - 399):
            seen[body[x : x + 400]] += 1
    wanted = set()
    for key, body in bodies:
        cover = np.zeros(len(body) + 1, int)
        for x in range(len(body) - 399):
            if seen[body[x : x + 400]] > 1:
                cover[x] += 1
                cover[x + 400] -= 1
        wanted.add((key, len(body), bytes(np.frombuffer(body, np.uint8)[np.cumsum(cover)[:-1] == 0])))
    return wanted


def test_repeated_strings_are_cut(spark, docs, nothing):
    bodies = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    found = remove_repeated_text(spark, docs).collect()
    assert len(found) == len(bodies) and {(r.id, r.n_bytes, bytes(r.kept)) for r in found} == without_repeated_strings(bodies)
    assert remove_repeated_text(spark, nothing).count() == 0


def test_passage_in_very_many_surroundings(spark):
    rng = random.Random(9)
    passage = words(rng, 90)
    texts = [f"{words(rng, 20)} {passage[rng.choice([0, 0, 7]):]} {words(rng, 20)}" for _ in range(2500)] + [f"{passage} the same end"] * 300
    table = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").repartition(4)
    found = remove_repeated_text(spark, table).collect()
    assert {(r.id, r.n_bytes, bytes(r.kept)) for r in found} == without_repeated_strings([(k, t.encode()) for k, t in enumerate(texts)])
    together = _anchor_spots(table.selectExpr("doc_id AS key", "cast(text AS binary) AS text"), 4).where("compare").groupBy("anchor").count()
    assert max((r["count"] for r in together.collect()), default=0) < 2000


def test_strings_around_a_common_passage_are_seldom_compared_alone(spark):
    rng = random.Random(10)
    passage = words(rng, 90)
    table = spark.createDataFrame([(k, f"{words(rng, 60)} {passage} {words(rng, 60)}".encode()) for k in range(2500)], "key bigint, text binary").repartition(4)
    spots = _anchor_spots(table, 4).checkpoint()
    kinds = _kinds_of_common_runs(spots)
    runs = _runs_to_compare(table, spots, kinds).where("common").checkpoint()
    strings = runs.agg({"count": "sum"}).first()[0]
    assert runs.count() > 2000 and strings > 100 * runs.count()
    blocks = _blocks(runs)
    assert blocks.count() + _undecided_strings(runs, _different_blocks(blocks)).count() < strings / 3


def test_suffix_order():
    rng = random.Random(3)
    strings = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 5))).encode() + b"c" * rng.randint(0, 60) for _ in range(300)]
    groups = np.array([rng.randrange(3) for _ in strings])
    order, shared = deep_shallow_sort(groups, strings)
    placed = [(groups[k], strings[k]) for k in order]
    assert placed == sorted(placed)
    for k in range(1, len(placed)):
        assert shared[k] == (common_prefix(placed[k - 1][1], placed[k][1]) if placed[k - 1][0] == placed[k][0] else -1)


def test_personal_data(docs):
    # Made-up contact details for the test.
    text = "Call +1 (743) 555-3824 or a.b@mail.example.org from 10.0.0.256, 10.0.0.25; card 4111 1111 1111 1111, not 4111111111111112."
    kinds = [(kind, text[a:b]) for kind, a, b in rule_spans(text)]
    assert kinds == [("email", "a.b@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824")]
    agree = Potentials.from_counts({("skip", 4, 4): 80, ("skip", 0, 0): 50, ("chain", 4, 4): 100, ("chain", 0, 0): 300})
    again = "Call +1 (743) 555-3824 today, or (743) 555-3824 at night, room 12."
    assert [again[a:b] for _, a, b in model_spans(again, rule_spans(again), agree)] == ["(743) 555-3824"]
    often = "Call +1 (743) 555-3824." + " Then dial 7435553824 or wait." * 40
    assert len(model_spans(often, rule_spans(often), agree)) == 40
    assert find_personal_data(docs, fit_potentials(docs)).count() == docs.count()


def test_vector_links(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 8))
    vectors = [*base, *(base[0] + rng.normal(size=(30, 8)) * 0.1), base[1], 2 * base[1]]
    rows = [(k, v.tolist(), k % 2 if k < 40 else 0) for k, v in enumerate(vectors)]
    odd = [(100, None, 0), (101, [0.0] * 8, 0), (102, [float("nan")] * 8, 0), (103, [None] * 8, 0), (104, base[0].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = (unit @ unit.T >= 0.98) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    np.fill_diagonal(linked, False)
    name = np.arange(len(rows))
    for _ in rows:
        name = np.minimum(name, np.where(linked, name[None, :], len(rows)).min(axis=1))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links(spark, table).collect()}
    assert found == {k: (int(linked[k].sum()), int(name[k]), bool(name[k] == k)) for k in range(len(rows))} | {r[0]: (0, r[0], True) for r in odd}
    assert vector_links(spark, table.limit(0)).count() == 0


def test_sites_sway_doubtful_documents(spark):
    rng = random.Random(6)
    rows = []
    for k in range(400):
        good = k % 4 > 0 if k % 2 else k % 8 == 0
        text = words(rng, 50) if good else " | ".join(words(rng, 1).upper() + "!!" for _ in range(50))
        rows.append((k, text, f"host{k % 2}", "p", int(good)))
    rows += [(900, None, None, None, None), (901, "", "host0", None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, host string, path string, quality int")
    found = {r.id: r for r in site_quality(table, fit_classifier(table)).collect()}
    assert len(found) == len(rows)
    assert np.mean([found[r[0]].kept == bool(r[4]) for r in rows[:400]]) > 0.95
    assert found[1].site_score > found[0].site_score
    assert {r.document_score for r in site_quality(table, None).collect()} == {0.5}


def test_every_form_of_page_address_names_its_site(spark, scratch):
    rng = random.Random(8)
    forms = ["", "/", ".html", "#top", "?page=2&ref=x", "/?page=2", ".html#top", ".html?ref=a/7"]
    good = lambda k: k // len(forms) % 2
    texts = [words(rng, 50) if good(k) else " | ".join(["BUY!!"] * 50) for k in range(80)]
    tables = {
        "documents": spark.createDataFrame([*enumerate(texts), (99, "no page")], "doc_id bigint, text string"),
        "labels": spark.createDataFrame([(k, good(k)) for k in range(80)], "doc_id bigint, quality int"),
        "pages": spark.createDataFrame([(f"https://host{good(k)}.example.org/en/{k}{forms[k % len(forms)]}",) for k in range(80)], "url string"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    found = {r.doc_id: r.site_score for r in document_quality(spark, scratch).collect()}
    assert all((found[k] > found[99]) if good(k) else (found[k] < found[99]) for k in range(80))


def alternating(letters: str, times: int) -> str:
    """Made-up words whose sums over powers agree modulo 2**64 when the two letters are swapped."""
    word = letters
    for _ in range(times):
        word += word.translate(str.maketrans(letters, letters[::-1]))
    return word


def test_pieces_with_equal_hashes_keep_their_own_values(monkeypatch):
    swapped = [alternating("ab", 10), alternating("ba", 10)]
    symbols = code_points("".join(swapped))
    one, other = span_hashes(symbols, np.array([0, 2048]), np.array([2048, 4096]))
    assert one != other
    monkeypatch.setattr(pieces, "span_hashes", lambda symbols, starts, ends: (ends - starts).astype(np.uint64) % np.uint64(3))
    encoder, counter = BatchEncoder(tokenizer("byte_bpe_50k.json")), PrefixCounter(tokenizer("word_bpe_49k.json"))
    for text in [*swapped, "one two six ten eleven", "two one ten six twelve"]:
        assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert counter.steps([text])[0].sum(dtype=np.int64) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_small_language_does_not_change_the_others_limits(spark):
    rng = random.Random(12)
    rows = [(k, words(rng, 60, "aa"), "aa") for k in range(600)]
    small = [(1000 + k, words(rng, 60, "uu"), "uu") for k in range(5)]
    schema = "doc_id bigint, text string, lang string"
    alone = fit_language_models(spark.createDataFrame(rows, schema))
    both = fit_language_models(spark.createDataFrame(rows + small, schema))
    assert both.languages == ["aa", "uu"] and both.most_bits[0] == pytest.approx(alone.most_bits[0])
    languages, _, rejected = both.predict([words(rng, 60, "uu") for _ in range(20)])
    assert set(languages) == {"uu"} and not any(rejected)


@pytest.mark.parametrize("few", [0, 50, 10_000])
def test_components_of_chains_stars_and_rings(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    links = [(k, k + 1) for k in range(300)] + [(1000, k) for k in range(1001, 1200)] + [(k, 2000 + (k + 1) % 50) for k in range(2000, 2050)] + [(5000, 5000)]
    found = connected_components(spark, spark.createDataFrame(links, "a bigint, b bigint")).collect()
    names = {r.node: r.component for r in found}
    assert len(found) == len(names) == 301 + 200 + 50
    for own in (range(301), range(1000, 1200), range(2000, 2050)):
        assert len({names[k] for k in own}) == 1 and names[own[0]] in own
