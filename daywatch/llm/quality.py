"""Quality classification by a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts.  Every path from a root
to a node is a conjunction of comparisons, a rule.  A logistic regression with a
lasso penalty weighs the rules and drops most.  Those left are compiled into one
Spark column expression, so scoring a corpus needs no Python.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Condition = tuple[str, str, float]


class RuleModel(NamedTuple):
    intercept: float
    #: (weight, conditions that must all hold)
    rules: list[tuple[float, tuple[Condition, ...]]]


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole.cast("double"), F.lit(0.0)), F.lit(0.0))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``_stats``, a struct of numbers that describe the whole text; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumn(
        "_counts",
        F.struct(
            F.length(text).alias("chars"),
            F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,]+", "")).alias("symbols"),
            F.regexp_count(text, F.lit(r"[A-Z][A-Z]")).alias("shouted"),
            F.regexp_count(text, F.lit(r"[0-9]")).alias("digits"),
            (F.size(F.split(text, "\n")) - 1).alias("breaks"),
            F.split(text, " ").alias("words"),
        ),
    )

    def c(name: str) -> Column:
        return F.col(f"_counts.{name}")

    words = F.size(c("words"))
    return counted.withColumn(
        "_stats",
        F.struct(
            F.log1p(c("chars")).alias("log_chars"),
            _share(c("symbols"), c("chars")).alias("symbol_share"),
            _share(c("shouted"), c("chars")).alias("shouted_share"),
            _share(c("digits"), c("chars")).alias("digit_share"),
            _share(c("breaks"), words).alias("breaks_per_word"),
            _share(F.size(F.array_distinct(c("words"))), words).alias("distinct_share"),
            _share(c("chars"), words).alias("word_length"),
        ),
    ).drop("_counts")


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path to a node of the trees that Spark describes in ``toDebugString``, as a sorted tuple of conditions."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        path = [step for step in path if step[0] < depth]
        path.append((depth, (names[int(found[2])], found[3], float(found[4]))))
        rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


def _holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(and_, [F.col(f"_stats.{name}") <= at if sign == "<=" else F.col(f"_stats.{name}") > at for name, sign, at in rule])


def fit_rules(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_labels: int = 12_000, trees: int = 12, depth: int = 3, lasso: float = 0.001) -> RuleModel:
    """Learn from at most ``max_labels`` labelled documents, chosen by a hash of their id.

    Rows without a label or id are left out.  With labels of one kind only, or
    none, there is no rule and every score is that label (or 0.5)."""
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64(F.col("_id").cast("string")), "_id")
        .limit(max_labels)
    )
    # The bound on the sample also bounds what is broadcast here.
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
    sample = with_statistics(texts, text_col).select("_stats", "label").persist()
    try:
        kinds = [r["label"] for r in sample.select("label").distinct().collect()]
        if len(kinds) < 2:
            return RuleModel({0.0: -30.0, 1.0: 30.0}.get(kinds[0], 0.0) if kinds else 0.0, [])
        # Everything is in memory now, so few and larger partitions make the many passes short.
        sample_rows = sample.coalesce(2)
        names = sample.schema["_stats"].dataType.names
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample_rows.select("_stats.*", "label"))
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="0.5").fit(vectors)
        rules = sorted(tree_rules(forest.toDebugString, names))
        held = sample_rows.select("label", array_to_vector(F.array(*[_holds(rule).cast("double") for rule in rules])).alias("features")).persist()
        fitted = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False, maxIter=40).fit(held)
        held.unpersist()
    finally:
        sample.unpersist()
    return RuleModel(float(fitted.intercept), [(float(w), rule) for w, rule in zip(fitted.coefficients, rules, strict=True) if w])


def score_rules(docs: DataFrame, model: RuleModel, *, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 (poor) to 1 (good), to every row, replacing a column of that name.  Empty and null texts are scored too."""
    total = reduce(add, [F.when(_holds(rule), weight).otherwise(0.0) for weight, rule in model.rules], F.lit(model.intercept))
    return with_statistics(docs, text_col).withColumn("score", 1 / (1 + F.exp(-total))).drop("_stats")
