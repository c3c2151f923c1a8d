"""Document operators against brute force on small built rows; all texts are made up."""

import glob
import hashlib
import itertools
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contactlake.llm import backoff, exact, language, minhash, mixing, packing, passages, quality, simhash
from contactlake.llm.tables import staged
from contactlake.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, lang string, component_id int, `KEY` string, size string"


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def odd_texts():
    draw = random.Random(3)
    base = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 6))) for _ in range(60)]
    texts = [None, "", " \t\n", "One", "one", "a  b", "a b", "ümlaut joined", "x\x0by"]
    texts += [" ".join(draw.choice(base) for _ in range(draw.randint(1, 90))) for _ in range(40)]
    texts += texts[9:16] + texts[9:12] + [texts[20] + " end", " ".join(base * 300)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, [None, "b", "a", "é"][n % 4], "xx", 1, "k", "s") for n, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("key", [F.xxhash64, lambda *values: F.pmod(F.xxhash64(*values), F.lit(3))], ids=["usual", "colliding"])
def test_exact_duplicates(spark, docs, key):
    groups = defaultdict(list)
    for n, text in enumerate(odd_texts()):
        groups[text or ""].append(n)
    want = {(n, max(ids), len(ids), n == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for n in ids}
    assert {tuple(r) for r in exact.exact_duplicates(docs, block_chars=50, key=key).collect()} == want
    assert exact.exact_duplicates(empty(spark)).isEmpty()


def test_exact_duplicates_of_repeated_rows(spark, docs):
    twice = docs.union(docs.where("doc_id < 5")).union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    found = exact.exact_duplicates(twice)
    assert found.count() == twice.count() and found.where("kept").count() == len({text or "" for text in odd_texts()})
    kept = exact.drop_exact_duplicates(twice)
    assert kept.columns == docs.columns and kept.count() == found.where("kept").count()


def test_simhash_and_groups(spark, docs):
    def fingerprint(text):
        found = words(text)
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    want = {n: fingerprint(text) for n, text in enumerate(odd_texts())}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in simhash.simhash(docs).collect()} == want
    assert simhash.near_duplicate_groups(empty(spark)).isEmpty()
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_near_duplicates_link_all_close_fingerprints(spark, max_bits):
    draw = random.Random(max_bits)
    prints = [draw.getrandbits(64) for _ in range(20)]
    for _ in range(150):
        prints.append(draw.choice(prints) ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(0, 3))))
    low = list(range(len(prints)))
    for _ in prints:
        for a, b in itertools.combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low[a] = low[b] = min(low[a], low[b])
        if all(low[a] == low[b] for a, b in itertools.combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= max_bits):
            break
    rows = spark.createDataFrame([(n, p - (1 << 64) if p >> 63 else p) for n, p in enumerate(prints)], "doc_id long, fingerprint long")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(rows, max_bits=max_bits).collect()} == dict(enumerate(low))


def test_near_duplicates_with_null_or_repeated_ids(spark):
    draw = random.Random(7)
    one, two, three, four, five = (" ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(80)) for _ in range(5))
    rows = [(None, one), (None, two), (None, two), (1, three), (1, four), (1, four), (None, four), (3, five), (2, five)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, one), (None, two), (1, three), (1, four), (2, five)])


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 160)}


def test_mixing_meets_targets(spark, docs):
    sizes = Counter()
    for n, text in enumerate(odd_texts()):
        sizes[[None, "b", "a", "é"][n % 4]] += len(words(text))
    table = mixing.source_sizes(docs)
    rows = mixing.mix_sources(docs, mixing.repeating_weights(table, [3, 1, 2]), sizes=table).collect()
    weights, total, targets = dict(zip(["a", "b", "é", None], [3, 1, 2, 3])), 1.5 * sum(sizes.values()), {}
    while True:
        level = (total - sum(targets.values())) / sum(w for s, w in weights.items() if s not in targets)
        over = [s for s, w in weights.items() if s not in targets and level * w > 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] for s in over}
        if not over:
            break
    targets |= {s: level * w for s, w in weights.items() if s not in targets}
    taken = Counter()
    for row in rows:
        source = [None, "b", "a", "é"][row.doc_id % 4]
        taken[source] += row.taken
        assert row.target == pytest.approx(targets[source]) and row.taken <= 2 * row["size"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    places = [row.position for row in rows if row.position is not None]
    assert places == sorted(places) and len(rows) == len(odd_texts())
    assert mixing.mix_sources(empty(spark), mixing.repeating_weights(mixing.source_sizes(empty(spark)), [1])).isEmpty()


def test_curriculum_draws_late_sources_late(spark):
    docs = spark.createDataFrame([(n, "a b c d", "early" if n % 2 else "late") for n in range(200)], "doc_id long, text string, source string")
    schedule = spark.createDataFrame([("early", 0.0, 1.0), ("early", 0.5, 0.0), ("late", 0.0, 0.0), ("late", 0.5, 1.0)], "source string, start double, weight double")
    mix = mixing.mix_sources(docs, schedule, share=1.0)
    ordered = [r.source for r in mixing.training_order(docs, mix).collect()]
    assert ordered == ["early"] * 100 + ["late"] * 100


def test_tempered_schedule_keeps_every_document(spark, docs):
    sizes = mixing.source_sizes(docs)
    schedule, share = mixing.tempered_schedule(sizes)
    lost = mixing.mix_sources(docs, schedule, share, sizes=sizes).where("size > 0 and taken < size")
    assert lost.isEmpty()


def test_packing_places_every_token_once(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    special = [(900, "a <|endoftext|> b"), (901, "three   spaces\n \n and\t tabs "), (902, "it's 12 o'clock !!  ")]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(special, "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(path)
    ids = {n: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for n, text in [*enumerate(odd_texts()), *special]}
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(more, path, window=64, keep_ids=True).collect():
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()
        assert (bytes(r.ids), r.ids_crc32, r.doc_tokens) == (piece, zlib.crc32(piece), len(ids[r.doc_id]))
        documents[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, ends in [(documents, {n: len(x) for n, x in ids.items()}), (sequences, {})]:
        for key, pieces in parts.items():
            at = 0
            for start, length in sorted(pieces):
                assert start == at
                at += length
            assert at == ends.get(key, at) and (parts is documents or at <= 64)
    assert set(documents) == set(ids)
    assert packing.pack_documents(empty(spark), path).isEmpty()


def test_fill_patterns_fills_windows_best():
    draw = random.Random(1)
    for _ in range(30):
        lengths = {draw.randint(1, 20): draw.randint(1, 9) for _ in range(6)}
        left = Counter(lengths)
        for fill in packing.fill_patterns(lengths, 20):
            for _ in range(fill.repeats):
                pieces = sorted(left.elements(), reverse=True)
                sums = {0}
                for piece in pieces[1:]:
                    sums |= {s + piece for s in sums if s + piece <= 20 - pieces[0]}
                assert sum(length * n for length, n in fill.counts.items()) == pieces[0] + max(sums)
                left -= Counter(fill.counts)
        assert not left


def test_minhash_estimates_shared_shingles(spark, docs):
    shingles = lambda text: {tuple(words(text)[i:i + 5]) for i in range(max(1, len(words(text)) - 4))}
    texts = odd_texts()
    pairs = [(a, b) for a in range(9, 60) for b in (a, (a * 7) % 50, len(texts) - 2)]
    rows = spark.createDataFrame([(texts[a], f"{texts[a]} {texts[b]}") for a, b in pairs] + [(None, ""), (" ", "a b")], "left string, right string")
    found = minhash.minhash(rows, {"left": "x", "right": "y"}).select("left", "right", minhash.likeness("x", "y").alias("near"), "x", "y").collect()
    errors = [r.near - len(shingles(r.left) & shingles(r.right)) / len(shingles(r.left) | shingles(r.right)) for r in found]
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07
    assert found[-2].x == found[-2].y and len(found[0].x) == 256


def test_passages_find_exact_and_fuzzy_copies_and_nothing_else(spark):
    draw = random.Random(2)
    fresh = lambda size: [f"w{draw.randrange(30000)}" for _ in range(size)]
    passage, rows = fresh(60), []
    for n in range(60):
        text = fresh(200)
        if n % 6 == 0:
            copied = list(passage)
            for place in draw.sample(range(10, 50), n % 4):
                copied[place] = "changed"
            text[70:130] = copied
        rows.append((n, " ".join(text)))
    rows += [(100, None), (101, ""), (102, " ".join(passage[:30]))]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(n, 0) for n in range(6, 60, 6)}
    assert all(r.start_word <= 80 and r.end_word >= 120 and r.similarity >= 0.8 for r in found)


def test_passages_whose_parts_stand_in_earlier_documents(spark):
    draw = random.Random(4)
    fresh = lambda size: [f"w{draw.randrange(10 ** 9)}" for _ in range(size)]
    passage = fresh(80)
    parts = [passage[:45], passage[35:], passage, passage]
    rows = [(n, " ".join(fresh(40) + part + fresh(40))) for n, part in enumerate(parts, 1)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(4, 40, 120, 3, 40, 120, 1.0)]


def test_passages_apart_by_other_words_are_found_each(spark):
    draw = random.Random(5)
    fresh = lambda size: [f"w{draw.randrange(10 ** 9)}" for _ in range(size)]
    one, two = fresh(52), fresh(52)
    rows = [(n, " ".join(fresh(40) + one + fresh(29) + two + fresh(40))) for n in range(2)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.start_word, r.end_word) for r in found} == {(40, 92), (121, 173)}


def test_passages_with_many_changed_or_inserted_words(spark):
    draw = random.Random(6)
    fresh = lambda size: [f"w{draw.randrange(10 ** 9)}" for _ in range(size)]
    rows, kinds = [], {"10 %": 6, "15 %": 9, "18 %": 11, "inserted": 0}
    for number, (kind, changed) in enumerate(kinds.items()):
        for n in range(200):
            passage = fresh(60)
            copied = list(passage)
            for place in draw.sample(range(60), changed):
                copied[place] = fresh(1)[0]
            if kind == "inserted":
                copied[11:11] = fresh(1)
            rows += [(1000 * number + n, " ".join(fresh(40) + passage + fresh(40))), (10000 + 1000 * number + n, " ".join(fresh(40) + copied + fresh(40)))]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.doc_id == r.first_id + 10000 for r in found)
    recall = Counter(list(kinds)[r.first_id // 1000] for r in found)
    assert recall["10 %"] >= 190 and recall["15 %"] >= 180 and recall["18 %"] >= 165 and recall["inserted"] == 200, recall


def test_passages_changed_where_their_earlier_parts_meet(spark):
    draw = random.Random(7)
    fresh = lambda size: [f"w{draw.randrange(10 ** 9)}" for _ in range(size)]
    passage = fresh(60)
    parts = [passage[:30], passage[31:], passage, passage[:30] + fresh(1) + passage[31:]]
    # Further documents have the parts again, and both ends of the place where they meet.
    parts[2:2] = [passage[20:40]]
    parts[4:4] = [passage[:30], passage[31:]]
    rows = [(n, " ".join(fresh(40) + part + fresh(40))) for n, part in enumerate(parts, 1)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r)[:6] for r in found] == [(7, 40, 100, 4, 40, 100)] and found[0].similarity == pytest.approx(59 / 60)


def test_changed_passages_near_each_other_are_found_each(spark):
    draw = random.Random(8)
    fresh = lambda size: [f"w{draw.randrange(10 ** 9)}" for _ in range(size)]
    one, two = fresh(60), fresh(60)
    changed = [passage[:30] + fresh(1) + passage[31:] for passage in (one, two)]
    rows = [(n, " ".join(fresh(40) + a + fresh(29) + b + fresh(40))) for n, (a, b) in enumerate([(one, two), changed])]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r)[:6] for r in found} == {(1, 40, 100, 0, 40, 100), (1, 129, 189, 0, 129, 189)}


def test_staged_tables_leave_no_shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")
    files = lambda: set(glob.glob(f"{folder}/**/shuffle_*.data", recursive=True))
    before = files()
    table = staged(spark.range(1000).groupBy((F.col("id") % 7).alias("part")).count(), "shuffled")
    assert table.count() == 7 and spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
    # Spark deletes them in the background; those of counting the rows are kept.
    deadline = time.monotonic() + 20
    while len(files() - before) > 1 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert len(files() - before) <= 1


def test_backoff_counts_and_normalisation(spark, docs):
    counts = Counter(w for text in odd_texts() for w in [*words(text), None])
    model = backoff.train(docs)
    assert (model.tokens, model.types) == (sum(counts.values()), len(counts))
    table = {r.key % (1 << 64): r for r in model.table.collect()}
    hashes = {backoff.END, *backoff._tokens(pa.array(odd_texts()))[0]}
    own = {word: table[int(word)] for word in hashes}
    pairs = Counter((a, b) for text in odd_texts() for a, b in itertools.pairwise([None, *words(text), None]))
    assert len(table) == len(counts) + len(pairs) and sum(r.seen for r in table.values()) == 2 * model.tokens
    for before, history in own.items():
        keys = [int(backoff._pair_keys(before, word)) for word in own]
        after = sum(10 ** (history.weight + r.share + (table[key].share if key in table else 0)) for key, r in zip(keys, own.values()))
        assert after + 10 ** history.weight * model.unseen_total == pytest.approx(1)
    scored = {r.doc_id: r for r in backoff.score_texts(docs, model).collect()}
    floor = model.tokens + 0.5 * (model.types + 1)
    for n, text in enumerate(odd_texts()):
        tokens = [*words(text), None]
        assert (scored[n].n_tokens, scored[n].n_known) == (len(tokens), len(tokens))
        assert scored[n].base_score == pytest.approx(sum(np.log10((counts[t] + 0.5) / floor) for t in tokens))
        hashed = [backoff.END, *backoff._tokens(pa.array([text], pa.string()))[0]]
        assert scored[n].score == pytest.approx(sum(own[a].weight + own[b].share + (r.share if (r := table.get(int(backoff._pair_keys(a, b)))) else 0)
                                                    for a, b in itertools.pairwise(hashed)))
    assert backoff.score_texts(empty(spark), backoff.train(empty(spark))).isEmpty()


def test_good_turing_frees_what_it_takes():
    sizes = {1: 1000, 2: 400, 3: 200, 4: 120, 5: 80, 6: 60}
    factors, freed = backoff.good_turing(sizes)
    assert freed == pytest.approx(sizes[1]) and all(0 < factor < 1 for factor in factors[1:])
    assert backoff.good_turing({})[1] == 0


def test_language_and_quality_on_held_out_documents(spark, data_dir):
    table = lambda name: spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
    documents, fold = table("documents"), F.col("doc_id") % 3
    found = language.identify(documents.where(fold == 0), language.train(documents.where(fold != 0)))
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count() and found.where("not accepted").count() <= 0.01 * found.count()
    model = quality.train(documents, table("labels").where(fold != 0))
    marked = documents.where(fold == 0).withColumn("good", quality.quality_score("text", model) >= 0.3).join(table("labels"), "doc_id").where("quality is not null")
    assert marked.where("good = (quality = 1)").count() >= 0.95 * marked.count()


def test_small_languages_reject_other_text(spark, data_dir):
    documents, fold = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang in ('fr', 'de', 'es')"), F.col("doc_id") % 3
    rare = documents.where("lang = 'fr'").limit(1).withColumn("lang", F.lit("rare"))
    model = language.train(documents.where(fold != 0).unionByName(rare))
    assert "rare" in model.languages and np.isfinite(model.limit).all()
    draw = random.Random(8)
    # Random letters, made up for the test.
    noise = [(n, " ".join("".join(draw.choice("bcdfghjklmnpqrstvwxz") for _ in range(6)) for _ in range(80))) for n in range(20)]
    assert language.keep_identified(spark.createDataFrame(noise, "doc_id long, text string"), model).isEmpty()
    held_out = documents.where(fold == 0)
    assert language.keep_identified(held_out, model).count() >= 0.98 * held_out.count()


def test_language_and_quality_of_odd_rows(spark, docs):
    model = language.train(docs)
    rows = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all((rows[n].lang_pred, rows[n].score, rows[n].accepted) == ("und", 0.0, False) for n in range(3))
    unknown = language.identify(docs, language.train(empty(spark)))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}
    untrained = quality.train(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(quality.quality_score("text", untrained)).collect()} == {0.5}


def test_language_results_leave_columns_of_the_same_name_alone(spark, docs):
    crowded = docs.withColumns({"language": F.lit("own"), "score": F.lit("own"), "found": F.lit("own")})
    found = language.identify(crowded, language.train(docs))
    assert found.columns == [*crowded.columns, "lang_pred", "score_", "cross_entropy", "accepted"]
    assert {tuple(row) for row in found.select("language", "score", "found").collect()} == {("own",) * 3}


def test_documents_with_both_labels_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "a good text"), (2, "a bad one"), (3, "disputed words")], "doc_id long, text string")
    clear, disputed = [(1, 1), (2, 0), (2, 0)], [(3, 0), (3, 1)]
    models = [quality.train(docs, spark.createDataFrame(rows, "doc_id long, quality int")) for rows in (clear, clear + disputed)]
    assert models[0].bias == models[1].bias and (models[0].weights == models[1].weights).all()
