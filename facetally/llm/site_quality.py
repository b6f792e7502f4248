"""Text quality from a classifier and from the site that a text comes from.

A classifier gives each text a first probability of being good. The mean over a host tells
more than one text can, and the mean over a path of the host more still, but sparse hosts and
paths would be judged by chance. Empirical Bayes shrinks each path's mean towards its host's
and each host's towards the mean of all texts, as strongly as the spread of the means calls
for. A text's own evidence is then combined with what the rest of its path suggests.

A null or empty text is judged by its zero counts, a null host or path is a site of its own,
and repeated rows are judged alike. Without labels of both kinds the classifier is neutral. An
empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetally.llm.batches import draw
from facetally.llm.quality_rules import FEATURES, text_features
from facetally.session import materialize

TRAINING_TEXTS = 20_000
SURE = 0.999


class Classifier(NamedTuple):
    """Logistic regression on scaled ``inputs``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float


def inputs() -> dict[str, Column]:
    """The shares and sizes that the classifier looks at."""
    c = F.col
    ratio = lambda a, b: F.least(c(a) / F.greatest(c(b), F.lit(1)), F.lit(20.0))
    ratios = {
        "symbols": ratio("n_symbols", "n_words"),
        "repeats": ratio("n_repeat_words", "n_words"),
        "repeated_lines": ratio("n_dup_lines", "n_lines"),
        "word_length": ratio("word_chars", "n_words"),
        "variety": ratio("n_distinct_words", "n_words"),
        "capitals": ratio("n_capitals", "n_letters"),
        "shouts": ratio("n_shouts", "n_words"),
    }
    return ratios | {f"root_{name}": F.sqrt(value) for name, value in ratios.items()} | {"size": F.log1p("n_words")}


def fit(rows: np.ndarray, good: np.ndarray, rounds: int = 50, ridge: float = 1.0) -> Classifier:
    """Newton's method for ridge logistic regression; neutral unless both classes occur."""
    if not len(good) or good.min() == good.max():
        return Classifier(np.zeros(rows.shape[1]), np.ones(rows.shape[1]), np.zeros(rows.shape[1]), 0.0)
    centre, scale = rows.mean(0), rows.std(0) + 1e-9
    x = np.hstack([(rows - centre) / scale, np.ones((len(rows), 1))])
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * rows.shape[1] + [1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (good - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return Classifier(centre, scale, w[:-1], float(w[-1]))


def logit(p: Column) -> Column:
    bounded = F.greatest(F.least(p, F.lit(SURE)), F.lit(1 - SURE))
    return F.log(bounded / (1 - bounded))


def prior_strength(groups: DataFrame, mean: str, n: str, parent: str) -> float:
    """How many texts the parent's mean is worth, by the spread of group means around it.

    Sampling alone spreads the means by p(1 - p) / n; the rest is the groups' own difference.
    """
    expected = F.col(parent) * (1 - F.col(parent))
    row = groups.agg(
        F.sum(F.col(n) * F.pow(F.col(mean) - F.col(parent), 2)).alias("spread"),
        F.sum(expected).alias("chance"),
        F.sum(F.col(n) * expected).alias("weighted"),
    ).head()
    own = (row["spread"] or 0) - (row["chance"] or 0)
    return float(np.clip((row["weighted"] or 0) / own, 1, 10_000)) if own > 0 else 10_000.0


def site_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str | Column,
    path: str | Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.5,
    training_texts: int = TRAINING_TEXTS,
) -> DataFrame:
    """Every row's ``quality``, its parts (``text_quality``, ``path_quality``) and ``kept``.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad). The classifier is fitted on
    about ``training_texts`` labelled texts, drawn by a hash of the id.
    """
    host, path = (F.col(x) if isinstance(x, str) else x for x in (host, path))
    sites = docs.select(id_column, text_column, host.alias("_host"), path.alias("_path"))
    measured = text_features(sites, id_column, text_column, ["_host", "_path"])
    rows = materialize(measured.select(id_column, "_host", "_path", *[v.alias(k) for k, v in inputs().items()]), "site")

    names = list(inputs())
    known = labels.where(F.col("quality").isNotNull()).select(id_column, F.col("quality").cast("double").alias("_good"))
    sample = rows.join(draw(known, training_texts, id_column), id_column).select("_good", *names).toArrow()
    table = np.column_stack([sample[name].to_numpy() for name in names])
    model = fit(table, sample["_good"].to_numpy())

    terms = [
        (F.col(n) - float(c)) / float(s) * float(w)
        for n, c, s, w in zip(names, model.centre, model.scale, model.weights, strict=True)
    ]
    judged = rows.select(
        id_column, "_host", "_path", (1 / (1 + F.exp(-(sum(terms, F.lit(model.bias)))))).alias("text_quality")
    )

    paths = judged.groupBy("_host", "_path").agg(F.count("*").alias("n"), F.sum("text_quality").alias("good"))
    paths = materialize(paths, "site-paths")
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = hosts.agg(F.sum("host_good") / F.sum("host_n")).head()[0]
    overall = 0.5 if total is None else float(total)
    hosts = hosts.withColumns({"host_mean": F.col("host_good") / F.col("host_n"), "overall": F.lit(overall)})
    worth = prior_strength(hosts, "host_mean", "host_n", "overall")
    hosts = hosts.withColumn("host_quality", (F.col("host_good") + worth * overall) / (F.col("host_n") + worth))
    paths = paths.join(hosts.select(F.col("_host").alias("_of"), "host_quality"), F.col("_host").eqNullSafe(F.col("_of")))
    path_worth = prior_strength(paths.withColumn("mean", F.col("good") / F.col("n")), "mean", "n", "host_quality")
    placed = paths.select(F.col("_host").alias("_h"), F.col("_path").alias("_p"), "n", "good", "host_quality")
    placed = materialize(placed, "site-paths")

    others = (F.col("good") - F.col("text_quality") + path_worth * F.col("host_quality")) / (
        F.col("n") - 1 + path_worth
    )
    same = F.col("_host").eqNullSafe(F.col("_h")) & F.col("_path").eqNullSafe(F.col("_p"))
    combined = logit(F.col("text_quality")) + logit(F.col("path_quality")) - logit(F.lit(overall))
    return (
        judged.join(placed, same)
        .withColumn("path_quality", others)
        .withColumn("quality", 1 / (1 + F.exp(-combined)))
        .withColumn("kept", F.col("quality") >= threshold)
        .select(id_column, "text_quality", "path_quality", "quality", "kept")
    )
