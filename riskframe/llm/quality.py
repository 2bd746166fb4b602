"""Document quality from the text and from where it was found, by hierarchical empirical Bayes.

The classifier's evidence on a text is combined with what is known of its host and of the part of the host
that its path names. The share of good documents expected there is estimated from the other documents at that
path, shrunk towards the share of the host's other paths, and that towards the share of the whole corpus, so
that places with few documents hardly count. A document's own text never counts towards its place. The weight of
each prior follows from how much the shares of that level differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.evidence import GOOD, class_posteriors, labelled_class, learn_classes
from riskframe.llm.reputation import host_of, path_of, server_of
from riskframe.sources.workspace import stored

KEEP_FROM = 0.5


def _log_odds(p: Column) -> Column:
    held = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), p))
    return F.log(held / (1 - held))


def _weight(level: DataFrame) -> float:
    """How many documents the column ``prior`` is worth, by how much the shares ``good / n`` differ from it."""
    spread = F.col("prior") * (1 - F.col("prior"))
    square = (F.col("good") - F.col("n") * F.col("prior")) ** 2
    share = F.try_divide(F.sum(square - F.col("n") * spread), F.sum(F.col("n") * (F.col("n") - 1) * spread))
    fitted = level.agg(share).first()[0]
    return 1 / (0.1 if fitted is None else min(max(fitted, 0.001), 0.5)) - 1


def _shrunk(good: Column, n: Column, weight: float, prior: Column) -> Column:
    return (good + F.lit(weight) * prior) / (n + F.lit(weight))


def with_place_prior(scored: DataFrame) -> tuple[DataFrame, float]:
    """Add ``prior``, the share of good documents expected at each document's place; and the share of all.

    ``scored`` has ``site``, ``section`` and ``p``, each document's probability of being good by its text.
    Null sites and sections are places of their own.
    """
    counts = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("good"))
    counts = stored(counts, "places")
    overall = counts.agg(F.try_divide(F.sum("good"), F.sum("n"))).first()[0]
    overall = 0.5 if overall is None else overall
    sites = counts.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("prior", F.lit(overall))
    weight = _weight(sites)
    sites = sites.select(F.col("site").alias("_site_"), F.col("n").alias("_n_"), F.col("good").alias("_good_"))
    elsewhere = _shrunk(F.col("_good_") - F.col("good"), F.col("_n_") - F.col("n"), weight, F.lit(overall))
    sections = counts.join(sites, F.col("site").eqNullSafe(F.col("_site_"))).withColumn("prior", elsewhere)
    weight = _weight(sections)
    places = sections.select("site", "section", "n", "good", "prior").toDF("_site_", "_section_", "_n_", "_good_", "_prior_")
    here = F.col("site").eqNullSafe(F.col("_site_")) & F.col("section").eqNullSafe(F.col("_section_"))
    prior = _shrunk(F.col("_good_") - F.col("p"), F.col("_n_") - 1, weight, F.col("_prior_"))
    return scored.join(places, here, "left").select(*scored.columns, prior.alias("prior")), overall


def judge_quality(
    docs: DataFrame, labels: DataFrame, urls: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """Id, ``text_score`` (by the text alone), ``place_prior``, ``quality`` (both) and ``kept``.

    ``labels`` has the key, ``quality`` and ``toxic`` (0 or 1) for some documents. ``urls`` has the key and
    ``url`` of documents whose address is known; of several, the first in order counts. Its host and the first
    folder of its path are the document's place. Without an address, the column ``source`` takes the host's
    place. A document is kept if it is good with a probability of ``KEEP_FROM`` or more. Every row of
    ``docs`` gives one row.
    """
    model = learn_classes(docs, labels.select(key, labelled_class().alias("class")), key, text)
    rows = docs.select(F.col(key), F.col(text).alias("_text_of_"), F.col(source).alias("source"))
    good = F.element_at("posteriors", model.classes.index(GOOD) + 1)
    scored = class_posteriors(rows, model, "_text_of_", [key, "source"]).select(key, "source", good.alias("p"))
    host, folder = server_of(host_of(F.col("url"))), F.regexp_extract(path_of(F.col("url")), "^/([^/]*)/", 1)
    found_at = urls.groupBy(key).agg(F.min("url").alias("url")).select(key, host.alias("_host_"), folder.alias("section"))
    placed = scored.join(found_at.where("_host_ <> ''"), key, "left")
    placed = stored(placed.select(key, F.coalesce("_host_", "source").alias("site"), "section", "p"), "text-scores")
    both, overall = with_place_prior(placed)
    # The classifier's odds hold for the corpus as a whole; the place's prior takes the place of that share.
    odds = _log_odds(F.col("p")) - _log_odds(F.lit(overall)) + _log_odds(F.col("prior"))
    both = both.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return both.select(
        key, F.col("p").alias("text_score"), F.col("prior").alias("place_prior"), "quality",
        (F.col("quality") >= KEEP_FROM).alias("kept"),
    )
