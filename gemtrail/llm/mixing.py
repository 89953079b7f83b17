"""Mixing sources to target weights by iterative proportional fitting.

Documents are summed into cells of source, language and topic. Raking scales the cells' tokens
until each of the three marginals has its target shares. A token budget turns the scales into
expected copies: documents of a cell below 1 are thinned out, those of a cell above 1 repeat.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemtrail.llm.tables import stored
from gemtrail.llm.topics import with_topics
from gemtrail.session import read_table

MARGINS = ("source", "lang", "topic")
FLATTEN = 0.9  # targets are shares of tokens to this power: below 1 it favours what is rare
TOLERANCE = 1e-4
MAX_ROUNDS = 12
SWEEPS = 3  # sweeps over the marginals in a round, between two looks at the error


def count_tokens(text: Column) -> Column:
    """Space-separated parts of a text, close to its word count; 0 without text."""
    spaces = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    return F.coalesce(F.when(F.length(text) > 0, spaces + 1), F.lit(0)).cast("long")


def flattened_targets(cells: DataFrame, margin: str, power: float = FLATTEN) -> DataFrame:
    """(value, share): target shares of a marginal, its token shares raised to ``power`` and summing to 1."""
    sizes = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    return sizes.select("value", (F.col("size") / F.sum("size").over(Window.partitionBy())).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``weight``, whose sums over each column in ``targets`` have the target shares.

    ``cells`` has one row per combination with its tokens; a value without target gets weight 0.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin, shares in targets.items():
        named = shares.select(F.col("value").alias(margin), F.col("share").alias(f"{margin}_share"))
        fitted = fitted.join(named, margin, "left").fillna(0.0, [f"{margin}_share"])
    fitted = stored(fitted, "mixing")
    for _ in range(MAX_ROUNDS):
        for _ in range(SWEEPS):
            for margin in targets:
                total = F.sum("weight").over(Window.partitionBy(margin))
                fitted = fitted.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"{margin}_share") / total).otherwise(0.0))
        fitted = stored(fitted, "mixing")
        off = [F.abs(F.sum("weight").over(Window.partitionBy(m)) - F.col(f"{m}_share")) for m in targets]
        worst = fitted.select(F.greatest(*off, F.lit(0.0)).alias("off")).agg(F.max("off")).first()[0]
        if worst is None or worst < TOLERANCE:
            break
    return fitted.drop(*(f"{margin}_share" for margin in targets))


def mix_sources(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0, budget: int | None = None) -> DataFrame:
    """``docs`` with mix_tokens, mix_topic, mix_expected, mix_copies, mix_probability and mix_kept.

    Source, language and topic come from their columns; without a ``topic`` column, topics are clusters of the texts'
    words. Nulls count as a value of their own. ``targets`` gives (value, share) per marginal, by default
    ``flattened_targets``. The mixture is expected to meet all targets with ``budget`` tokens, by default as many
    as ``docs`` has. mix_expected is how often a document should occur in it; mix_copies is the whole part of that
    and one more by luck for the rest. mix_probability is the chance of one copy or more, and mix_kept says if there is
    one. A document's luck depends on its doc_id (or text, without one) and ``seed`` alone. Texts without tokens are
    treated as their cell is, or occur once in a cell without tokens. Columns of these names are replaced.
    """
    own = docs.drop("mix_tokens", "mix_topic", "mix_expected", "mix_copies", "mix_probability", "mix_kept")
    own = own.withColumn("mix_topic", F.col("topic")) if "topic" in own.columns else with_topics(own, "mix_topic")
    keys = {"_source": F.col("source"), "_lang": F.col("lang"), "mix_topic": F.col("mix_topic")}
    keyed = own.withColumns({k: F.coalesce(v.cast("string"), F.lit("")) for k, v in keys.items()} | {"mix_tokens": count_tokens(F.col("text"))})
    names = [F.col(key).alias(margin) for key, margin in zip(keys, MARGINS, strict=True)]
    cells = stored(keyed.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")), "mixing")
    raked = rake(cells, targets or {margin: flattened_targets(cells, margin) for margin in MARGINS})
    tokens, weight = raked.agg(F.sum("tokens"), F.sum("weight")).first()
    per_weight = (tokens if budget is None else budget) / weight if weight else 0.0
    expected = F.when(F.col("tokens") > 0, F.col("weight") * per_weight / F.col("tokens")).otherwise(1.0)
    rates = raked.select(*(F.col(m).alias(k) for k, m in zip(keys, MARGINS, strict=True)), expected.alias("mix_expected"))
    own_key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    luck = F.pmod(F.xxhash64(own_key, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    whole = F.floor("mix_expected")
    joined = keyed.join(rates, list(keys)).drop("_source", "_lang")
    copied = joined.withColumn("mix_copies", whole + (luck < F.col("mix_expected") - whole).cast("long"))
    return copied.withColumns({"mix_probability": F.least("mix_expected", F.lit(1.0)), "mix_kept": F.col("mix_copies") > 0})


def raked_mixture_at(spark: SparkSession, root: str) -> DataFrame:
    """How often every document should occur in the mixture, and how often it does."""
    docs = read_table(spark, root, "documents")
    mixed = mix_sources(docs.select("doc_id", "text", "source", "lang", *(name for name in docs.columns if name == "topic")))
    return mixed.select("doc_id", "source", "lang", "mix_topic", "mix_tokens", "mix_expected", "mix_copies", "mix_probability", "mix_kept")
