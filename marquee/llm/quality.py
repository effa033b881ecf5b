"""Text quality scores from a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts, every path in them
becomes a rule (a conjunction of thresholds), and a lasso logistic regression
keeps the few rules that matter. The result is a Spark column expression over
the statistics, so scoring needs no model on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import store, without

#: Statistics of a text; shares are between 0 and 1, and all are 0 for an empty text.
STATISTICS = (
    "word_length",  # mean characters per word
    "upper_share",  # upper-case among all letters
    "digit_share",  # digits among the characters
    "symbol_share",  # marks that prose seldom uses, among the characters
    "shout_share",  # ! and ? among the characters
    "stop_share",  # words ending in a full stop
    "variety",  # log of distinct words by log of words, which hardly depends on length
    "repeat_share",  # words equal to the word before them
    "line_length",  # mean words per line, at most 100, divided by 100
    "distinct_lines",  # distinct among all lines
)
_SYMBOLS = "#$%&*+/<=>@[\\]^_`{|}~"

#: (statistic, whether it must be above, threshold): a rule is a conjunction of these.
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: str | None) -> tuple[float, ...]:
    """``STATISTICS`` of one whole text; null counts as empty."""
    import math

    text = text or ""
    words, lines, n = text.split(), text.split("\n"), len(text)
    if not words:
        return (0.0,) * len(STATISTICS)
    lower = text.lower()
    cased = sum(map(str.__ne__, text, text.swapcase())) if len(text) == len(text.swapcase()) else n
    upper = sum(map(str.__ne__, text, lower)) if len(text) == len(lower) else 0
    return (
        sum(map(len, words)) / len(words),
        upper / max(1, cased),
        sum(map(text.count, "0123456789")) / n,
        sum(map(text.count, _SYMBOLS)) / n,
        (text.count("!") + text.count("?")) / n,
        (text.count(". ") + text.count(".\n") + text.endswith(".")) / len(words),
        math.log1p(len(set(words))) / math.log1p(len(words)),
        sum(map(str.__eq__, words, words[1:])) / len(words),
        min(1.0, len(words) / len(lines) / 100),
        len(set(lines)) / len(lines),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, ``STATISTICS``...) for each document; other columns are not read."""

    def measure(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = [text_statistics(t.as_py()) for t in batch.column(1)]
            columns = zip(*rows) if rows else ((),) * len(STATISTICS)
            arrays = [batch.column(0), *(pa.array(c, pa.float64()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", *STATISTICS])

    schema = "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, schema)


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights; ``score`` is the probability of label 1."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The probability as an expression over the statistics columns."""
        terms = [F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.weights]
        total = reduce(Column.__add__, terms, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    """Whether all conditions of a rule hold for a row."""
    return reduce(Column.__and__, [F.col(s) > t if above else F.col(s) <= t for s, above, t in rule])


def tree_rules(forest) -> list[Rule]:
    """Every path from a root to another node of the forest's trees, each once."""
    found: dict[Rule, None] = {}

    def walk(node, path: Rule) -> None:
        if path:
            found[tuple(sorted(path))] = None
        if node.subtreeDepth():
            split = node.split()
            name, threshold = STATISTICS[split.featureIndex()], split.threshold()
            walk(node.leftChild(), (*path, (name, False, threshold)))
            walk(node.rightChild(), (*path, (name, True, threshold)))

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), ())
    return list(found)


def fit_rules(
    labelled: DataFrame, max_rows: int = 50_000, trees: int = 12, depth: int = 3, penalty: float = 0.002
) -> RuleEnsemble:
    """Learn a rule ensemble from rows with ``STATISTICS`` and ``label`` (0 or 1; null rows are ignored).

    About ``max_rows`` rows, chosen by a hash of their statistics, are used
    when there are more. With a single label value or no rows at all there is
    nothing to tell apart, and every score is that label's share (0.5).
    """
    rows = labelled.where(F.col("label").isin(0, 1)).select(
        F.col("label").cast("double"), array_to_vector(F.array(*STATISTICS)).alias("features"), *STATISTICS
    )
    counts = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        return RuleEnsemble({0.0: -6.0, 1.0: 6.0}[next(iter(counts))] if counts else 0.0, ())
    if total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64(*STATISTICS), F.lit(total)) < max_rows)
    rows = store(rows, "labelled-statistics")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="0.5").fit(rows)
    rules = tree_rules(forest)
    if not rules:
        return RuleEnsemble(_logit(counts[1.0] / total), ())
    held = array_to_vector(F.array(*(holds(r).cast("double") for r in rules)))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40, standardization=False)
    fitted = lasso.fit(store(rows.select("label", held.alias("features")), "rule-matrix"))
    weights = tuple((r, float(w)) for r, w in zip(rules, fitted.coefficients) if w)
    return RuleEnsemble(float(fitted.intercept), weights)


def _logit(share: float) -> float:
    import math

    return math.log(share / (1 - share))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each document.

    ``labels`` has doc_id and quality (0 or 1). A document is held out from
    learning when crc32 of its doc_id as text is divisible by ``folds``. Empty
    and null texts are scored like any other. ``predicted`` is 1 from
    ``threshold`` on.
    """
    measured = store(with_statistics(docs), "text-statistics")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))
    learned = measured.where(~held_out).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    scored = measured.select("doc_id", held_out.alias("held_out"), fit_rules(learned).score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose predicted quality is 0."""
    return without(docs, quality_scores(docs, labels).where("predicted = 0"))
