"""How often to repeat each document so that domains get their target share of the tokens.

Documents belong to domains softly: a classifier fitted to labelled documents gives each the
probabilities of all domains. The rates of documents are the least-squares solution for the
domains' expected token totals, found by projected gradient steps. A step changes a document's
rate by its probabilities times one number per domain, so all that a step gathers is one total
per domain, and the rates follow from the probabilities and the steps so far.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.graph import saved
from tablekit.llm.subwords import class_probabilities, fit_classifier

LOG = logging.getLogger(__name__)


def _rate(odds: Column, steps: list[list[float]], least: float) -> Column:
    rate = F.lit(1.0)
    for step in steps:
        moved = sum((F.element_at(odds, d + 1) * F.lit(float(s)) for d, s in enumerate(step)), rate)
        rate = F.greatest(F.lit(float(least)), moved)
    return rate


def solved_steps(rows: DataFrame, shares: list[float], least: float, most_steps: int = 40, close: float = 0.002) -> list[list[float]]:
    """The gradient steps, one number per domain each, for ``rows`` (n_tokens, odds).

    The targets' sum is the smallest at which no domain has to shrink below ``least``. If a domain is still more than
    ``close`` of that sum off its target after ``most_steps``, a warning tells by how much.
    """
    def totals(rate: Column) -> list[float]:
        sums = [F.sum(F.col("n_tokens") * rate * F.element_at("odds", d + 1)) for d in range(len(shares))]
        return [x or 0.0 for x in rows.agg(*[s.alias(str(d)) for d, s in enumerate(sums)]).first()]

    have = totals(F.lit(1.0))
    goal = max(h / s for h, s in zip(have, shares)) * max(least, 1e-9) if least else sum(have)
    want, steps, now = [goal * s for s in shares], [], have

    def gap() -> float:
        return max(abs(n - w) for n, w in zip(now, want)) / max(goal, 1e-9)

    while len(steps) < most_steps and gap() > close:
        steps.append([(w - n) / h if h else 0.0 for n, w, h in zip(now, want, have)])
        now = totals(_rate(F.col("odds"), steps, least))
    if gap() > close:
        LOG.warning("after %d steps a domain is still %.2f %% of all tokens off its target", len(steps), 100 * gap())
    return steps


def domain_rates(documents: DataFrame, labels: DataFrame, targets: dict[str, float], least: float = 1.0,
                 columns: list[str] | None = None, class_rows: int = 300) -> DataFrame:
    """``documents`` (doc_id, text, ...) with the columns n_tokens, odds, rate and copies added.

    ``labels`` has doc_id and label, a domain; ``targets`` gives each domain's share of the tokens,
    above 0. The classifier is fitted to at most ``class_rows`` documents of each domain. n_tokens counts words and the end of the text; odds are the domains'
    probabilities in the order of ``targets``; copies is the rate rounded up or down at random (by a
    hash of the row), so that it is right on average. No rate is below ``least``: at 1, every
    document stays. If fewer than two domains have labelled documents, every rate is 1.
    Missing texts count as empty, and repeated rows are rows of their own. Columns of the
    names added are replaced. With ``columns``, only these of ``documents`` are returned; what is
    known of the texts is then written once instead of being worked out again.
    """
    total = sum(targets.values())
    model = fit_classifier(documents, labels, list(targets), class_rows)
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]++")) + 1
    names = documents.columns if columns is None else columns
    added = ["n_tokens", "odds", "rate", "copies"]
    shown = [F.col(f"`{c}`") for c in names if c not in added] + [F.col(c) for c in added]
    rows = documents.withColumn("n_tokens", tokens.cast("long"))
    if not model:
        return rows.withColumns({"odds": F.array().cast("array<double>"), "rate": F.lit(1.0), "copies": F.lit(1)}).select(*shown)
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    rows = rows.withColumn("odds", class_probabilities(F.col("text"), model)).withColumn("_chance", chance)
    if columns is not None:
        rows = known = saved(rows.select(*[F.col(f"`{c}`") for c in names if c not in added], "n_tokens", "odds", "_chance"), "odds")
    else:
        known = saved(rows.select("n_tokens", "odds"), "odds")
    steps = solved_steps(known, [t / total for t in targets.values()], least)
    rows = rows.withColumn("rate", _rate(F.col("odds"), steps, least))
    return rows.withColumn("copies", F.floor(F.col("rate") + F.col("_chance")).cast("int")).select(*shown)


def mixed(documents: DataFrame, labels: DataFrame, targets: dict[str, float], least: float = 1.0) -> DataFrame:
    """``documents`` with each row as often as :func:`domain_rates` says, in its own columns."""
    # Read back from what was written, so that no task classifies texts once more, in further Python workers.
    rows = domain_rates(documents.select(F.struct("*").alias("_row"), "doc_id", "text"), labels, targets, least, ["_row"])
    return rows.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
