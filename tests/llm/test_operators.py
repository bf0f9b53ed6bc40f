"""Operators on text and vectors against brute force, on small made-up tables with odd rows."""

import re
import time
import tracemalloc
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwave.llm import classifier, lines, mixing, near_duplicates, outliers, passages, pseudonyms, secrets, tokens, vectors
from stockwave.llm.groups import Forest
from stockwave.llm.queries import rank_file
from stockwave.llm.words import mix

DOCS = "doc_id long, text string, lang string, source string, n_shingles long, kept string"


def words(n, seed):
    """Made-up prose: n words drawn from a few thousand."""
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and null, empty and one-word texts; with columns named like results."""
    base, passage = words(120, 1), words(20, 2)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [base, None, "", "word", base, near.upper(), f"{words(30, 3)} {passage}", f"{passage} {words(30, 4)}", "word", words(90, 5)]
    rows = [(i, t, "en", None if i == 3 else f"s{i % 2}", 0, "x") for i, t in enumerate(texts)] + [(None, base, None, "s1", 0, "x")]
    return spark.createDataFrame(rows, DOCS)


def test_mix_meets_targets_without_exceeding_them(spark, docs):
    rows = mixing.mix_sources(spark, docs).collect()
    sizes = {r["source"]: r["source_size"] for r in rows}
    # Brute force: raise the level of all targets until the words are used up.
    weights, limit = dict(zip(["s0", "s1", None], [5, 2, 1])), {s: 2 * n for s, n in sizes.items()}
    low, high = 0.0, 1e6
    for _ in range(100):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(limit[s], weights[s] * level) for s in sizes) < 1.5 * sum(sizes.values()) else (low, level)
    for r in rows:
        assert r["target"] == pytest.approx(min(limit[r["source"]], weights[r["source"]] * low), abs=1e-3)
        assert 0 <= r["copies"] <= 2
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(spark, docs).collect()))


def test_words_taken_come_near_the_target_of_small_sources(spark):
    draw = np.random.default_rng(8)
    rows = [(40 * s + i, words(int(draw.choice([30, 200, 1500])), 40 * s + i), f"s{s}") for s in range(6) for i in range(40)]
    rows += rows[:5]
    got = mixing.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows) and all(0 <= r["copies"] <= 2 for r in got)
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        missing = own[0]["target"] - sum(r["copies"] * r["size"] for r in own)
        assert abs(missing) <= 750  # half the longest document
        most = max(r["copies"] for r in own)
        assert missing <= 100 or all(r["size"] > missing for r in own if r["copies"] < most)


def test_vector_search_is_exact_with_ties(spark):
    values = np.random.default_rng(0).integers(-3, 4, (60, 4)).tolist()
    table = spark.createDataFrame([*enumerate(values), (60, None)], "vec_id long, units array<long>")
    got = vectors.top_scores(table, table.where("vec_id % 7 = 0"), k=5, block=16).collect()
    for q in range(0, 60, 7):
        best = sorted((-int(np.dot(values[q], v)), i) for i, v in enumerate(values) if i != q)[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == best


def test_long_texts_encode_as_if_in_one_piece(spark, docs):
    encoding = tokens.make_encoding(tokens.read_ranks(rank_file()), tokens.SPLIT_PATTERN)
    text = f"{words(20_000, 6)}{' ' * 70_000}end\n\n  {words(9, 7)}"
    assert tokens.encode_text(encoding, text) == encoding.encode_ordinary(text)
    decoded = tokens.decode_documents(tokens.encode_documents(docs, rank_file()), rank_file())
    back = {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded.collect()}
    assert back == {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_pseudonyms_keep_format_and_links(spark):
    # Invented numbers and addresses.
    text = "card 4111 1111 1111 1111, again 4111 1111 1111 1111; not 4111111111111112; on 2020-02-29 from 10.1.2.3 or +1 (171) 555-2028 a.b@mail.example.com"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "plain text 42")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in pseudonyms.pseudonymise(rows, "key").collect()}
    card, again = re.findall(r"\d{4} \d{4} \d{4} \d{4}", got[1]["text"])
    digits = [int(c) for c in card.replace(" ", "")]
    assert card == again != "4111 1111 1111 1111"
    assert sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert "4111111111111112" in got[1]["text"] and got[1]["n_replaced"] == 6
    assert not re.search(r"2020-02-29|10\.1\.2\.3|555-2028|a\.b@", got[1]["text"])
    assert got[2]["text"] is None and got[3]["text"] == "plain text 42" and got[3]["n_replaced"] == 0


def test_cards_beside_other_numbers_are_replaced(spark):
    # Invented numbers.
    card = "4111 1111 1111 1111"
    texts = [f"{card} 12/27", f"{card} 123", f"2 {card}", f"12 2027 {card}", f"{card} {card}", f"{card} 3782 822463 10005"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in pseudonyms.pseudonymise(rows, "key").collect()}
    new = re.match(r"[\d ]{19}", got[0]["text"])[0]
    assert new != card and [got[i]["text"] for i in range(5)] == [t.replace(card, new) for t in texts[:5]]
    assert "3782 822463 10005" not in got[5]["text"] and [got[i]["n_replaced"] for i in range(6)] == [1, 1, 1, 1, 2, 2]


def test_phone_numbers_are_replaced_and_other_numbers_stay(spark):
    # Invented numbers.
    phones = ["555-867-5309", "555.867.5309", "555 867 5309", "1-555-867-5309", "0171 5557713", "030/555 7713", "555 867 5309 555 867 5310"]
    others = ["1 000 000", "100 200 3000", "3.141.5926", "2020-2021", "0.171 5557", "5558675309", "1234 5678", "10 20 30 40 50 60 72"]
    rows = spark.createDataFrame([(i, f"call {t} now") for i, t in enumerate(phones + others)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in pseudonyms.pseudonymise(rows, "key").collect()}
    assert [got[i]["n_replaced"] for i in range(len(phones + others))] == [1] * 6 + [2] + [0] * len(others)
    assert all(t not in got[i]["text"] for i, t in enumerate(phones))


def test_dates_keep_the_order_they_were_read_in(spark):
    # Invented dates.
    dates = ["2020-02-13", "13/02/2020", "02/13/2020", "02/14/2020", "02/15/2020", "02/16/2020", "99/99/2020"]
    rows = spark.createDataFrame(list(enumerate(dates)), "doc_id long, text string")
    got = [r["text"] for r in pseudonyms.pseudonymise(rows, "key").orderBy("doc_id").collect()]
    day = datetime.strptime(got[0], "%Y-%m-%d")
    assert got[1] == day.strftime("%d/%m/%Y") and got[2] == day.strftime("%m/%d/%Y") and got[6] == dates[6]
    assert all(datetime.strptime(d, "%m/%d/%Y") for d in got[2:6])


def test_long_runs_of_digits_and_labels_do_not_exhaust_the_stack(spark):
    """All made up for the test: numbers and a host name far longer than real ones."""
    texts = ["1" * 20_000, "12 " * 10_000 + "x", "a@b" + ".c" * 20_000, "1-" * 10_000 + "4111 1111 1111 1111"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["n_replaced"] for r in pseudonyms.pseudonymise(rows, "key").orderBy("doc_id").collect()]
    assert got == [0, 0, 1, 1]


def test_repeated_passages_go_from_the_later_document(spark, docs):
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(spark, docs).collect()}
    assert got[4]["n_removed"] == got[4]["n_words"] == 120 and got[0]["n_removed"] == 0
    assert got[7]["n_removed"] == 20 and got[6]["n_removed"] == 0 and got[7]["kept_text"] == words(30, 4)
    assert [f.asDict() for f in got[7]["factors"]] == [{"start": 0, "n_words": 20, "source_doc": 6, "source_start": 30}]
    assert got[1]["kept_text"] == got[2]["kept_text"] == "" and got[None]["n_removed"] == 0


def test_near_duplicates_share_a_group(spark, docs):
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(spark, docs).collect()}
    assert got[0] == (0, True) and got[4] == got[5] == (0, False) and got[8] == (3, False)
    assert all(got[i] == (i, True) for i in (1, 2, 3, 6, 7, 9)) and got[None] == (None, True)


def test_signatures_estimate_similarity():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 20)]
    signed = near_duplicates.super_minhash(np.concatenate(sets), np.repeat([0, 1], 100), 2, 1024)
    assert (signed[0] == signed[1]).mean() == pytest.approx(80 / 120, abs=0.05)


def test_lines_stay_in_one_place(spark):
    line = words(40, 8)
    rows = [(1, f"{line}\nshort line\n\nend"), (2, f"{line.upper()}\nShort  line\n\nshort lines"), (3, line.replace(line.split()[5], "other")), (4, None), (5, "")]
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\nshort lines", 3: "", 4: None, 5: ""}


def test_lines_of_97_percent_edit_similarity_are_repeats(spark):
    rows, similar = [], set()
    for n in range(600):
        size, edits = 34 + n // 12, 1 + n % 2
        line = words(size, 1000 + n).split()
        changed = [f"new{k}" if k % 17 == 5 and k // 17 < edits else w for k, w in enumerate(line)]
        rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(changed))]
        if 100 * edits <= 20 * size:
            similar.add(len(rows) - 1)
    got = lines.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).where("text = ''").collect()
    assert {r["doc_id"] for r in got} == similar


def test_no_line_of_80_percent_edit_similarity_is_missed(spark):
    draw = np.random.default_rng(8)
    rows, similar = [], set()
    for n in range(600):
        size = 4 + n // 8
        line = [f"w{n}x{k}" if k % 3 else "the" for k in range(size)]
        changed, edits = list(line), min(size // 5 + n % 2, size - 1)
        if n % 8 == 0:
            changed, edits = [*line[: size // 2], "new", *line[size // 2 :]], 1
        else:
            for k in draw.choice(np.arange(size), edits, replace=False):
                changed[k] = f"new{n}x{k}"
        rows += [(2 * n, " ".join(line)), (2 * n + 1, " ".join(changed))]
        if 100 * edits <= 20 * max(size, len(changed)):
            similar.add(2 * n + 1)
    got = lines.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).where("n_lines_removed = 1").collect()
    assert {r["doc_id"] for r in got} == similar


def test_edits_agree_with_a_full_table():
    draw = np.random.default_rng(3)
    for _ in range(400):
        a, b = (draw.integers(0, 3, draw.integers(0, 12)).astype(np.uint64) for _ in range(2))
        if draw.random() < 0.5:
            b = np.delete(a, draw.integers(0, len(a), 1)) if len(a) else a
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert [lines.edits_within(a, b, most) for most in range(6)] == [row[-1] <= most for most in range(6)]


def test_nine_in_ten_lines_meet_that_differ_in_a_word_of_34(spark):
    draw = np.random.default_rng(4)
    own = draw.integers(0, 2**63, (1000, 34)).astype(np.uint64)
    changed = own.copy()
    changed[:, 7] = draw.integers(0, 2**63, 1000)
    both, begins = np.concatenate([own, changed]), np.arange(0, 68_001, 34)
    sketches = np.concatenate([lines.word_maps(both.ravel(), begins), lines.simhashes(both.ravel(), begins)], axis=1)
    table = spark.createDataFrame([(i, 34, bytearray(s.tobytes())) for i, s in enumerate(sketches)], "node long, weight long, sketch binary")
    keys = lines.repeated_keys(table)
    found = lines.likely_members(spark, table, keys).join(keys, "key").groupBy("key").agg(F.collect_set("node").alias("nodes")).collect()
    met = {(a, b) for r in found for a in r["nodes"] for b in r["nodes"] if a < b}
    assert sum((i, i + 1000) in met for i in range(1000)) >= 900
    assert lines.repeated_keys(table.limit(0)).count() == 0


def test_common_words_do_not_outvote_the_others():
    draw = np.random.default_rng(7)
    made = [np.concatenate([draw.integers(0, 3, 300), draw.integers(10, 10**9, 300)]) for _ in range(2)]
    hashes, begins = mix(np.concatenate(made).astype(np.uint64)), np.array([0, 600, 1200])
    counted = lines.occurrences(hashes, begins)
    assert all(len(np.unique(counted[a:b])) == 600 for a, b in zip(begins[:-1], begins[1:]))
    assert len(np.intersect1d(counted[:600], counted[600:])) == sum(min((made[0] == w).sum(), (made[1] == w).sum()) for w in range(3))
    plain, fair = (np.bitwise_count(s[0] ^ s[1]).sum() for s in (lines.simhashes(h, begins) for h in (hashes, counted)))
    assert plain < 200 < 300 < fair


def test_simhash_bits_are_those_of_most_words():
    draw = np.random.default_rng(6)
    sizes = [1, 5, 254, 255, 256, 1000]
    hashes, begins = draw.integers(0, 300, sum(sizes)).astype(np.uint64), np.concatenate([[0], np.cumsum(sizes)])
    got = lines.simhashes(hashes, begins)
    for line, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
        drawn = np.stack([np.unpackbits(mix(hashes[a:b] ^ seed).view(np.uint8).reshape(-1, 8), axis=1) for seed in lines.SEEDS[:16]], axis=1)
        assert (np.packbits(2 * drawn.sum(axis=0, dtype=int) > b - a, axis=1).view(np.uint64).ravel() == got[line]).all()


def test_similar_lines_connect_as_all_pairs_do():
    draw = np.random.default_rng(5)
    made = [draw.integers(0, 4, draw.integers(5, 12)).astype(np.uint64) for _ in range(120)]
    blocks = np.array([0, 2, 50, 120])
    for percent in (60, 80):
        forests = [Forest(120), Forest(120)]
        for i, j in lines.similar_lines(blocks, made, percent):
            forests[0].join(i, j)
        for a, b in zip(blocks[:-1], blocks[1:]):
            for i in range(a, b):
                for j in range(i + 1, b):
                    if lines.edits_within(made[i], made[j], max(len(made[i]), len(made[j])) * (100 - percent) // 100):
                        forests[1].join(i, j)
        assert [forests[0].root(i) for i in range(120)] == [forests[1].root(i) for i in range(120)]


def test_lines_under_one_key_are_compared_in_little_memory():
    counts, maps = np.full(2000, 20), np.zeros((2000, lines.WIDE_MAPS), np.uint64)
    tracemalloc.start()
    pairs = sum(len(others) for _, others in lines.may_be_similar(np.array([0, 2000]), counts, maps, 80))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == 2000 * 1999 // 2
    assert peak < 64 << 20


def test_connected_lines_are_not_compared_again():
    words = [np.arange(10, dtype=np.uint64) for _ in range(4)]
    links = lines.similar_lines(np.array([0, 4]), words, 80, groups=np.array([7, 7, 9, 9]))
    assert len(links) == 1 and {i // 2 for i in links[0]} == {0, 1}


def test_classifier_tells_held_out_junk_from_prose():
    junk = [re.sub(" ", " | ", words(30, s)) for s in range(100)]
    texts, good = pa.array([words(30, s + 500) for s in range(100)] + junk), np.arange(200) < 100
    model = classifier.fit(texts.take(pa.array(np.arange(0, 200, 2))), good[::2])
    owner, feature = classifier.features(texts)
    shown = classifier.margins(owner, feature, 200, model.weights, model.squares, model.bias) * model.slope + model.offset
    assert ((shown > 0) == good)[1::2].mean() > 0.95


def test_outliers_are_rejected_and_prose_is_kept(spark):
    rows = [(i, words(50 + i, i), "en", "s") for i in range(60)] + [(99, re.sub(" ", " ### ", words(60, 99)), "en", "s"), (100, None, None, None)]
    got = {r["doc_id"]: r for r in outliers.keep_typical(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i]["kept"] for i in range(60)) and not got[99]["kept"] and not got[99]["base_failed"] and got[100]["base_failed"]


def test_a_rare_kind_of_text_is_measured_from_its_own_median(spark):
    # Made-up words as long as those of scripts that put few spaces.
    rows = [(i, words(50 + i % 60, i), "en", "s") for i in range(300)]
    rows += [(1000 + i, " ".join(w * 8 for w in words(60 + i, i).split()), "th", "s") for i in range(20)]
    rows += [(2000, re.sub(" ", " ### ", words(60, 99)), "en", "s"), (2001, "few words", "xx", "s")]
    got = {r["doc_id"]: r for r in outliers.keep_typical(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == len(rows) and all(got[i]["kept"] for i, *_ in rows[:320]) and not got[2000]["kept"]
    assert not got[2001]["kept"] and got[2001]["distance"] is not None


def test_one_more_document_changes_no_clear_verdict(spark):
    rows = [(i, words(50 + i % 60, i), "en", "s") for i in range(201)]
    rows += [(i, re.sub(" ", " ### ", words(60, i)), "en", "s") for i in range(300, 303)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    verdicts = []
    for size in (196, 197, 201):
        some = outliers.keep_typical(spark, table.where(f"doc_id < {size} or doc_id >= 300"))
        verdicts.append({r["doc_id"]: r["distance"] for r in some.collect()})
    assert all(d < 30.86 if i < 300 else d > 30.86 for v in verdicts for i, d in v.items())
    assert all(abs(verdicts[0][i] - verdicts[1][i]) < 0.2 * verdicts[0][i] + 0.2 for i in verdicts[0])


def python_spans(text):
    """Base spans of a text, by Python's own regular expressions."""
    spans = []
    for kind, (pattern, group, least) in enumerate([secrets.KINDS[k] for k in secrets.BASE]):
        spans += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    return ",".join(f"{secrets.BASE[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_base_spans_equal_those_of_a_plain_scan(spark):
    # Invented credentials, in random order between words of several alphabets.
    draw = np.random.default_rng(9)
    parts = ["token=abc123", "API_KEY: 'x/y+z=='", "secret=short", "pwd", "passwd=a", "AKIA" + "Q7RT2MZX" * 2, "AKIASHORT", "0a" * 12, "0a" * 11, "é", "\U0001f511", "\n"]
    texts = [draw.choice([" ", "", "\t"]).join(draw.choice(parts, draw.integers(0, 300))) for _ in range(60)]
    table = spark.createDataFrame([(i, t, f"o{i % 7}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = secrets.find_secrets(spark, table).select("doc_id", secrets.written(F.col("base")).alias("spans")).collect()
    assert {r["doc_id"]: r["spans"] for r in got} == {i: python_spans(t) for i, t in enumerate(texts)}


def test_a_text_of_many_secrets_is_searched_in_time_with_their_number(spark):
    # Invented credentials: one text repeats two kinds 20,000 times each.
    text = " ".join(f"token={i:08d} k{i:08d}-{i:016d}" for i in range(20_000))
    table = spark.createDataFrame([(1, text, "o")], "doc_id long, text string, source string")
    begun = time.monotonic()
    row = secrets.find_secrets(spark, table).select(F.size("base").alias("base"), F.size("all").alias("all")).first()
    assert tuple(row) == (20_000, 40_000) and time.monotonic() - begun < 120


def test_secrets_that_many_owners_have_are_no_live_ones(spark):
    # Invented credentials.
    common, own = "AKIA" + "EXAMPLE0" * 2, "AKIA" + "Q7RT2MZX" * 2
    rows = [(i, f"é key {common}", f"owner{i}") for i in range(5)] + [(9, f"token = 'abc' {own}", "owner9"), (10, None, None)]
    found = secrets.find_secrets(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = {r["doc_id"]: r for r in found.select("doc_id", secrets.written(F.col("all")).alias("spans"), F.size("live").alias("live")).collect()}
    assert got[0]["spans"] == "access:6:26" and got[0]["live"] == 0 and got[9]["live"] > 0 and got[10]["spans"] == ""
