"""Each operator against a brute-force version, an exact round trip or held-out accuracy."""

import base64
import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import (
    archives, contamination, language, licenses, linededup, mixing, neardup, quality, reputation, rules,
)

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_words int, `Hit_Words` string, copy string"
#: Odd rows for every operator: nulls, no text, white space, one very long word, a long text, repeats.
ODD = [None, "", " \n\t\n", "x" * 300_000, "long text here\n" * 20_000, "same words\nsame words", "same words\nsame words", "é ß 漢字 🙂    ", "a b c"]


def documents(spark, texts, ids=None):
    rows = [(k if ids is None else ids[k], t, None, None, 7, "kept", "kept") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("documents", "pages", "labels", "benchmark")}


def test_rule_measures(spark, tables):
    docs = tables["documents"].select("doc_id", "text").union(documents(spark, ODD, range(-9, 0)).select("doc_id", "text"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in rules.policy_verdicts(docs).collect():
        text = texts[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if triples[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_ablation_counts(spark):
    ledger = spark.createDataFrame([(1,), (1,), (3,), (0,)], "failed bigint")
    found = {r["rule"]: (r["fails"], r["fails_only_this"]) for r in rules.ablation(ledger, "base").collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (1, 0)}


def expected_hits(text, items, size=10):
    words, hit, found = WORDS.findall(fold(text)), set(), set()
    for item, other in items:
        own = WORDS.findall(fold(other))
        n = min(size, len(own))
        windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k : k + n]) in windows:
                hit |= set(range(k, k + n))
                found.add(str(item))
    return len(words), len(hit), ",".join(sorted(found))


@pytest.mark.parametrize("chars", [10_000, 60])
def test_benchmark_text(spark, chars):
    items = [(2, "One two three four five six seven eight nine ten eleven twelve"), (10, "short item"), (3, "..."), (4, None)]
    texts = [*ODD[:3], *ODD[5:], f"so {items[0][1].upper()} end", "zero " + items[0][1][4:], "a SHORT, item. Short item", "three four five"]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = contamination.find_benchmark_text(documents(spark, texts).select("doc_id", "text"), bench, broadcast_chars=chars)
    for row in found.collect():
        n, hit, ids = expected_hits(row["text"], [i for i in items if i[1]])
        assert (row["n_words"], len(row["hit_words"]), ",".join(row["hit_items"])) == (n, hit, ids)
    report = {r["doc_id"]: r for r in contamination.contamination_report(documents(spark, texts), bench).collect()}
    assert report[0]["items_sha256"] == hashlib.sha256(b"").hexdigest() and not report[0]["contaminated"]
    kept = contamination.remove_contaminated(documents(spark, texts), bench)
    assert kept.columns == documents(spark, texts).columns
    assert kept.count() == sum(not r["contaminated"] for r in report.values())


def shingles(text):
    words = WORDS.findall(fold(text))
    return collections.Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else collections.Counter()


def near_groups(texts, threshold=0.8):
    """The smallest id of each text's group, by comparing all pairs."""
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = sum((sets[a] & sets[b]).values())
            if both and both / sum((sets[a] | sets[b]).values()) >= threshold:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates(spark):
    base = [f"w{k}" for k in range(200)]
    texts = [*ODD, " ".join(base), " ".join(base)]
    # Copies with one to six changed words: some are near the original, some only near another copy.
    texts += [" ".join(f"new{c % 3}" if k % 30 == 7 and k // 30 < c % 7 else w for k, w in enumerate(base)) for c in range(40)]
    texts += [" ".join(f"other{k}_{d}" for k in range(80)) for d in range(5)]
    found = {r["doc_id"]: (r["group_id"], r["kept"]) for r in neardup.near_duplicates(documents(spark, texts)).collect()}
    expected = near_groups(texts)
    assert [found[k] for k in range(len(texts))] == [(g, g == k) for k, g in enumerate(expected)]
    kept = neardup.keep_one_of_each(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == sorted(set(expected))


def test_repeated_lines(spark):
    long_line = " ".join(f"p{k}" for k in range(60))
    run = "\n".join(" ".join(f"{c}{k}" for k in range(20)) for c in "abc")
    texts = [long_line, f"new\n{long_line}\nend", f"{run}\nmine", f"yours\n\n{run}", run.split("\n")[0], None, "", "x\n" * 30]
    found = {r["doc_id"]: r["text"] for r in linededup.without_repeats(documents(spark, texts)).collect()}
    assert found == {**dict(enumerate(texts)), 1: "new\nend", 3: "yours\n"}
    odd = linededup.without_repeats(documents(spark, ODD)).collect()
    assert len(odd) == len(ODD)


def test_a_repeated_passage_goes_to_its_last_line(spark):
    passage = "\n".join(" ".join(f"{c}{k}" for k in range(n)) for c, n in zip("abcd", (20, 49, 18, 2)))
    texts = [passage, passage, f"new\n{passage}\n\nend"]
    found = {r["doc_id"]: r["text"] for r in linededup.without_repeats(documents(spark, texts)).collect()}
    assert found == {0: passage, 1: "", 2: "new\n\nend"}


def test_repeated_lines_of_a_very_long_text(spark):
    lines = [f"line {k} of a text that somebody sent twice" for k in range(300_000)]
    again = lines[:1000] + ["a line of its own"] + lines[1000:]
    started = time.monotonic()
    found = linededup.without_repeats(documents(spark, ["\n".join(lines), "\n".join(again)])).orderBy("doc_id").collect()
    assert found[0]["text"] == "\n".join(lines) and found[1]["text"] == "a line of its own"
    assert time.monotonic() - started < 90


def test_repeated_lines_against_all_runs(spark, tables):
    docs = tables["documents"].select("doc_id", "text")
    seen, expected = {}, {}
    for doc in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        lines = [(k, x, len(x.split())) for k, x in enumerate(doc["text"].split("\n")) if x.split()]
        for a in range(len(lines)):
            words = 0
            for b in range(a, len(lines)):
                words += lines[b][2]
                if words >= linededup.MIN_WORDS:
                    first = seen.setdefault(tuple(x for _, x, _ in lines[a : b + 1]), (doc["doc_id"], lines[a][0], lines[b][0]))
                    if first[0] != doc["doc_id"] or lines[a][0] > first[2]:
                        expected.setdefault(doc["doc_id"], set()).update(range(lines[a][0], lines[b][0] + 1))
    found = {r["id"]: set(r["lines"]) for r in linededup.repeated_lines(docs).collect()}
    assert found == expected and found


def test_languages_of_held_out_documents(spark, tables):
    docs = tables["documents"]
    found = language.language_report(docs).where("held_out").join(docs, "doc_id")
    right, least, most = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.95 and least >= 0 and most <= 1
    model = language.learn_languages(docs)
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(documents(spark, [*ODD, "12 34!"]), model).collect()}
    assert [odd[k] for k in (0, 1, 2, 9)] == ["und"] * 4 and odd[4] in model.languages


def test_longest_matches_of_a_suffix_automaton():
    text = [ord(c) for c in "abracadabra abrab"]
    steps = language.suffix_automaton(text)
    for start in range(len(text)):
        state = 0
        for symbol in text[start:]:
            state = steps[state][symbol]
    state = 0
    for symbol in map(ord, "abrac"):
        state = steps[state][symbol]
    assert ord("b") not in steps[state]


def test_archives_give_pages_back(spark, scratch):
    texts = [*ODD, ODD[4], "\r\n\r\nWARC/1.1\r\n" * 3_000]
    pages = spark.createDataFrame([(k, f"http://x.org/{k}\r\n ü", t) for k, t in enumerate(texts)], "page_id bigint, url string, html string")
    archives.write_archives(pages, f"{scratch}/archives")
    found = {r["page_id"]: r for r in archives.read_archives(spark, f"{scratch}/archives").collect()}
    payloads = [(t or "").encode() for t in texts]
    for k, payload in enumerate(payloads):
        row, first = found[k], payloads.index(payload)
        assert row["complete"] and row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == k else ("revisit", first))
        assert first != k or row["payload"] == payload


def test_a_missing_segment_shows(spark, scratch):
    records = list(archives.page_records(5, None, b"y" * 50_000, None, "2025-01-01T00:00:00Z"))
    assert len(records) == 4
    rows = spark.createDataFrame([(r.decode(),) for r in records[:2] + records[3:]], "value string").coalesce(1)
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(f"{scratch}/broken")
    row = archives.read_archives(spark, f"{scratch}/broken").first()
    assert (row["page_id"], row["complete"], row["payload"]) == (5, False, None)


def test_url_rules_and_reputation(spark):
    urls = {
        "http://A.net/x": "block", "http://b.example.net/en/1": "allow", "http://b.example.net/de/1": "block",
        "http://example.com/de/": "block", "http://anet/x": "allow", "http://x.org": "allow", "http://bad.org/a?b": "block",
        "http://bad.org/fr/1": "allow", "http://net": "allow", "no url": "allow", None: "allow", "http://rare.org/": "allow",
    }
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id int, url string")
    labels = [("http://bad.org/", False)] * 40 + [("http://fine.org/", True)] * 60 + [("http://rare.org/", False)]
    found = reputation.judge_urls(pages, spark.createDataFrame(labels, "url string, good boolean")).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == list(urls.values())
    assert (found[0]["host"], found[0]["path"], found[0]["rule"]) == ("a.net", "/x", "net/")
    assert (found[10]["host"], found[10]["path"], found[10]["rule"]) == ("", "", None)
    none = spark.createDataFrame([], "url string, good boolean")
    assert reputation.judge_urls(pages, none).count() == len(urls)


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    urls = {"http://new.bad.com/": "block", "http://new.fine.com/": "allow", "http://new.com/": "allow", "http://a.new/": "allow"}
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id int, url string")
    labels = [(f"http://h{k}.{name}.com/", name == "fine") for k in range(20) for name in ("bad", "fine") for _ in range(5)]
    found = reputation.judge_urls(pages, spark.createDataFrame(labels, "url string, good boolean")).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == list(urls.values())
    assert found[0]["good_rate"] < 0.1 and found[1]["good_rate"] > 0.9
    # Three bad pages elsewhere say too little about a host of another suffix.
    few = spark.createDataFrame([("http://bad.com/", False)] * 3, "url string, good boolean")
    assert reputation.judge_urls(pages, few).where("page_id = 3").first()["verdict"] == "allow"


def test_ports_and_addresses(spark):
    labels = [("http://bad.com/", False)] * 30 + [("http://fine.com/", True)] * 60 + [("http://10.0.0.7/", False)] * 30
    urls = {"http://bad.com:8080/": "block", "http://me@bad.com/": "block", "http://192.168.0.7/": "allow", "http://10.0.0.7:81/": "block", "http://[::1]:80/": "allow"}
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id int, url string")
    found = reputation.judge_urls(pages, spark.createDataFrame(labels, "url string, good boolean")).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == list(urls.values()) and found[0]["host"] == "bad.com:8080"
    levels = reputation._levels(F.col("host"), reputation.SUFFIXES)
    row = spark.createDataFrame([("192.168.0.7",)], "host string").withColumns(levels).first()
    assert row["domain"] == row["suffix"] == "192.168.0.7"


def test_domains_under_suffixes_of_several_labels(spark):
    hosts = {
        "a.b.co.uk": ("b.co.uk", "co.uk"), "b.co.uk": ("b.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "x.a.com": ("a.com", "com"),
        "net": ("net", "net"), "y.x.city.co.uk": ("x.city.co.uk", "city.co.uk"), "a.b.uk": ("b.uk", "uk"),
    }
    levels = reputation._levels(F.col("host"), reputation.SUFFIXES | {"city.co.uk"})
    found = spark.createDataFrame([(h,) for h in hosts], "host string").withColumns(levels).collect()
    assert {r["host"]: (r["domain"], r["suffix"]) for r in found} == hosts
    labels = [(f"http://h{k}.{name}.co.uk/", name == "fine") for k in range(20) for name in ("bad", "fine") for _ in range(5)]
    pages = spark.createDataFrame([(0, "http://new.bad.co.uk/"), (1, "http://new.fine.co.uk/")], "page_id int, url string")
    judged = reputation.judge_urls(pages, spark.createDataFrame(labels, "url string, good boolean"))
    assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {0: "block", 1: "allow"}


def test_licenses(spark):
    filler = " ".join(f"word{k}" for k in range(40))
    texts = [*ODD, *(f"{filler}. {n.upper()}! {filler}" for n in licenses.NOTICES.values())]
    found = collections.defaultdict(set)
    for row in licenses.scan_licenses(documents(spark, texts)).collect():
        found[row["doc_id"]].add(row["license"])
    assert dict(found) == {len(ODD) + k: {name} for k, name in enumerate(licenses.NOTICES)}


def test_license_headers_and_full_texts(spark):
    filler = " ".join(f"word{k}" for k in range(700))
    known = [*licenses.HEADERS, *licenses.full_texts()]
    gpl = """This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version."""
    texts = [*(f"{filler}. {text} {filler}" for _, text in known), gpl, known[-1][1][:300]]
    found = collections.defaultdict(set)
    for row in licenses.scan_licenses(documents(spark, texts)).collect():
        found[row["doc_id"]].add(row["license"])
    assert dict(found) == {**{k: {name} for k, (name, _) in enumerate(known)}, len(known): {"GPL-2.0"}}


def licenses_without_index(text, templates):
    """Licenses of which some window has most runs of words, from comparing every window with every template."""
    words = re.findall("[a-z0-9]+", (text or "").lower())
    runs = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)]
    longest = collections.defaultdict(int)
    for group, size, *_ in templates:
        longest[group] = max(longest[group], size + size // 8)
    found = set()
    for group, _, name, own, _, marks in templates:
        for k in range(0, len(runs), longest[group] + 1):
            window = set(runs[k : k + 2 * longest[group] - 2])
            share = len(window & set(own)) / len(set(own))
            if share >= licenses.CONTAINED and all(len(window & set(m)) * 2 > len(m) for m in marks):
                found.add(name)
    return found


def test_licenses_against_comparing_all_windows(spark, tables):
    pick = random.Random(2)
    known = [*licenses.NOTICES.items(), *licenses.HEADERS, *licenses.full_texts()]
    changed = []
    for _, text in known * 3:  # with some words replaced, about as many as may be
        words = text.split()
        for k in pick.sample(range(len(words)), len(words) // 40):
            words[k] = "other"
        changed.append(" ".join(["before"] * pick.randrange(50) + words + ["after"] * pick.randrange(50)))
    docs = tables["documents"].select("doc_id", "text").union(documents(spark, changed, range(-len(changed), 0)).select("doc_id", "text"))
    templates = licenses._templates(known)
    expected = {(r["doc_id"], name) for r in docs.collect() for name in licenses_without_index(r["text"], templates)}
    found = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(docs).collect()}
    assert found == expected and len({k for k, _ in found if k < 0}) > len(changed) / 2


def test_quality_of_labelled_documents(spark, tables):
    docs, labels = tables["documents"], tables["labels"]
    addresses = ["http://a.org:80/en/1", "http://a.org/en/2", "http://a.org/fr/1", "no address", None]
    urls = spark.createDataFrame([(k, u) for k, u in enumerate(addresses)] + [(0, "http://b.org/")], "doc_id bigint, url string")
    found = quality.judge_quality(docs, labels, urls).join(labels.withColumnRenamed("quality", "label"), "doc_id")
    good = (F.col("label") == 1) & (F.col("toxic") == 0)
    assert found.agg(F.avg((F.col("kept") == good).cast("int"))).first()[0] > 0.93
    nothing = labels.where("false")
    assert quality.judge_quality(documents(spark, ODD), nothing, urls).count() == len(ODD)


def test_place_priors_by_hand(spark):
    pick = random.Random(3)
    rows = [(k, f"h{k % 4}", pick.choice(["", "en", None]), round(pick.random() ** (1 + k % 4), 3)) for k in range(60)]
    rows += [(60, "alone", "en", 0.01), (61, None, None, 0.5), (62, None, None, 0.75)]

    def weight(members):
        above = sum((good - n * prior) ** 2 - n * prior * (1 - prior) for n, good, prior in members)
        below = sum(n * (n - 1) * prior * (1 - prior) for n, _, prior in members)
        return 1 / min(max(above / below, 0.001), 0.5) - 1

    def total(test):
        chosen = [p for k, site, section, p in rows if test(k, site, section)]
        return len(chosen), sum(chosen)

    overall = sum(r[3] for r in rows) / len(rows)
    site_weight = weight([(*total(lambda k, a, b: a == site), overall) for site in {r[1] for r in rows}])

    def section_prior(site, section):
        n, good = total(lambda k, a, b: a == site and b != section)
        return (good + site_weight * overall) / (n + site_weight)

    places = {r[1:3] for r in rows}
    section_weight = weight([(*total(lambda k, *at: at == place), section_prior(*place)) for place in map(tuple, places)])
    found, share = quality.with_place_prior(spark.createDataFrame(rows, "doc_id int, site string, section string, p double"))
    priors = {r["doc_id"]: r["prior"] for r in found.collect()}
    assert share == pytest.approx(overall) and len(priors) == len(rows)
    for k, site, section, _ in rows:
        n, good = total(lambda other, *at: other != k and at == (site, section))
        assert priors[k] == pytest.approx((good + section_weight * section_prior(site, section)) / (n + section_weight))
    # A document that is alone on its host says nothing about the host.
    assert priors[60] == pytest.approx(overall)


def test_mixing_meets_its_targets(spark, tables):
    targets = {"good": 0.6, "poor": 0.3, "toxic": 0.1}
    found = mixing.mix_documents(tables["documents"], tables["labels"], targets)
    drawn = F.col("n_words") * F.col("rate")
    shares = found.agg(*(F.sum(drawn * F.col("domains")[c]) / F.sum(drawn) for c in targets), F.min("rate")).first()
    assert list(shares)[:3] == pytest.approx(list(targets.values()), abs=0.01) and shares[3] >= 0
    assert mixing.mix_documents(documents(spark, ODD), tables["labels"]).count() == len(ODD)


@pytest.mark.parametrize("seed", range(6))
def test_rates_against_a_plain_solver(spark, seed):
    """Corpora with hardly any good text, where most rates are 0 or large."""
    draw = np.random.default_rng(seed)
    posteriors = draw.dirichlet([0.05, 0.4, 0.4], 400)
    words = draw.integers(1, 500, 400)
    targets = np.array([0.9, 0.09, 0.01])
    rows = [(int(n), [float(x) for x in p]) for n, p in zip(words, posteriors)]
    members = spark.createDataFrame(rows, "n_words bigint, posteriors array<double>")
    errors = []
    for steps in (1, 3, 60):
        moves, shares = mixing.fit_rates(members, targets, steps)
        tokens = (words * mixing._rates(posteriors, moves)) @ posteriors
        assert shares == pytest.approx(tokens / tokens.sum())
        errors.append(np.square(tokens - targets * words.sum()).sum())
    assert errors == sorted(errors, reverse=True)
    # Plain projected gradient on all rates at once, with a step that is surely short enough.
    part = posteriors * words[:, None]
    rate, step = np.ones(400), 1 / np.linalg.norm(part, 2) ** 2
    for _ in range(20_000):
        rate = np.maximum(rate - step * part @ (part.T @ rate - targets * words.sum()), 0)
    best = np.square(part.T @ rate - targets * words.sum()).sum()
    assert np.sqrt(errors[-1]) <= np.sqrt(best) + 3e-3 * words.sum()


def test_targets_out_of_reach(spark, tables):
    docs = documents(spark, ["the same text"] * 5)
    found = mixing.mix_documents(docs, tables["labels"].where("false"))
    assert found.where("rate > 0").count() == 5
    with pytest.raises(mixing.TargetsOutOfReach, match="closest shares"):
        mixing.mix_documents(docs, tables["labels"].where("false"), most_missed=0.01)


def test_empty_tables(spark, tables):
    none, labels, bench = documents(spark, []), tables["labels"], tables["benchmark"]
    found = [
        neardup.near_duplicates(none), linededup.without_repeats(none), contamination.contamination_report(none, bench),
        rules.policy_verdicts(none), language.language_report(none), licenses.scan_licenses(none),
        quality.judge_quality(none, labels, none.selectExpr("doc_id", "text as url")), mixing.mix_documents(none, labels),
        contamination.contamination_report(none, bench.where("false")),
    ]
    assert [df.count() for df in found] == [0] * len(found)
