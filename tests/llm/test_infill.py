"""Fill-in-the-middle text against a plain version on strings, and its exact way back."""

import hashlib

from pyspark.sql import functions as F

from riskframe.llm import infill

TEXTS = [None, "", "a", "é漢🙂 ß", "holds <S> a marker", "<", "P><M", "same text " * 40, "same text " * 40, "🙂" * 90_000, "\n\x00 \t"]


def expected(key, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", len(text), None, None
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(text), low, high - low
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(text), low, high - low


def rows(spark, n):
    keyed = [(k, TEXTS[k % len(TEXTS)], "kept", "other") for k in range(n)] + [(None, "no key", None, None)]
    return spark.createDataFrame(keyed, "doc_id bigint, text string, source string, Form string")


def test_cuts_and_way_back(spark):
    docs = rows(spark, 300)
    made = infill.fill_in_middle(docs)
    assert made.columns == ["doc_id", "source", "output", "form", "n", "prefix_chars", "middle_chars"]
    found = {r["doc_id"]: (r["output"], r["form"], r["n"], r["prefix_chars"], r["middle_chars"]) for r in made.collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert found == {key: expected(key, text) for key, text in texts.items()}
    assert {f[1] for f in found.values()} == {"plain", "psm", "spm"}
    back = {r["doc_id"]: r["text"] for r in infill.restore(made).collect()}
    assert back == {key: text or "" for key, text in texts.items()}


def test_no_documents(spark):
    assert infill.restore(infill.fill_in_middle(rows(spark, 5).where(F.lit(False)))).count() == 0
