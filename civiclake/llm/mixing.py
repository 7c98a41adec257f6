"""Sample a corpus so that its token distribution matches target shares on several margins at once.

Documents with the same value on every margin form a cell. Iterative proportional fitting (raking)
rescales the cells' token weights to each margin in turn until all targets are met. A cell's fitted
weight divided by its available tokens is the sampling probability of its documents. Everything runs
in Spark SQL, and texts are not shuffled as long as the cell table is small enough to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.words import WORD_PATTERN
from civiclake.operators.lookups import Lookup
from civiclake.sources.scratch import materialize

# Up to this many cells are fitted in one task, several sweeps at a time. Larger tables use joins.
SINGLE_TASK_CELLS = 100_000

_SWEEPS_PER_TASK = 5
# Cap the rates, which would otherwise grow without bound when a target is infeasible.
_MAX_RATE = 1e6


@dataclass(frozen=True)
class Margin:
    """A column or expression to stratify by, with a target token share for each of its values.

    With `weights`, shares are proportional to them; unlisted values are excluded, and listed values
    missing from the corpus are ignored. Otherwise, shares are proportional to the available tokens
    raised to `exponent`: 1 preserves the corpus distribution and 0 makes it uniform. Null is
    treated as a regular value.
    """

    by: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, available_tokens: Column) -> Column:
        """Return the unnormalised share for a value, given its available token count."""
        if self.weights is None:
            return F.pow(available_tokens, self.exponent)
        names = F.lit(list(self.weights)).cast("array<string>")
        weights = F.lit([float(weight) for weight in self.weights.values()]).cast(
            "array<double>"
        )
        matched = F.zip_with(
            names, weights, lambda name, share: F.when(name.eqNullSafe(value), share)
        )
        return F.greatest(F.array_max(matched), F.lit(0.0))


def word_count(text: Column | str = "text") -> Column:
    """Return the word count, a proxy for the token count that needs no tokenizer."""
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def lexical_topic(text: Column | str = "text", num_topics: int = 8) -> Column:
    """Return a topic ID for corpora without topic labels, or null if the text has no long words.

    The ID is derived from the minimum hash of the text's long words, so the more vocabulary two
    texts share, the more likely they are to get the same topic.
    """
    long_words = F.regexp_extract_all(text, F.lit(r"\p{L}{6,}+"), F.lit(0))
    return F.pmod(
        F.array_min(F.transform(long_words, lambda word: F.xxhash64(word))), num_topics
    )


def mix_documents(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: Column | str,
    fraction: float,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> DataFrame:
    """Add per-margin `target_shares`, a calibrated sampling `probability` and a `kept` flag to each
    document, replacing any existing columns with those names. In expectation, the sample contains
    `fraction` of the corpus's tokens.

    Sampling is without replacement, so a value with too few tokens for its share contributes all
    its documents. Fitting stops when a sweep changes no probability by more than `tolerance`, or
    after `max_sweeps`.

    Every row gets a result. A document with a null or zero token count, such as an empty one,
    counts as one token. Sampling uses a hash of `doc_id`, so it is deterministic, and rows with
    equal or null IDs share the same random draw. Empty input produces empty output.
    """
    if not margins or not 0 < fraction <= 1:
        raise ValueError("a mix needs at least one margin and a fraction in (0, 1]")
    cell = F.array(*[_column(margin.by).cast("string") for margin in margins]).alias(
        "cell"
    )
    num_tokens = F.greatest(_column(tokens), F.lit(1))
    cells_df = materialize(
        docs.groupBy(cell).agg(F.sum(num_tokens).cast("double").alias("tokens"))
    )
    fitted_df = _Raking(cells_df, margins).fit(fraction, tolerance, max_sweeps)

    rows = docs.select(cell, F.struct("*").alias("row"))
    rows = Lookup(fitted_df, ["cell"], is_stored=True).join(rows, "left")
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id"), 11) / 2.0**53
    )
    row = (
        F.col("row")
        .withField("target_shares", F.col("shares"))
        .withField("probability", F.col("probability"))
        .withField("kept", uniform_draw < F.col("probability"))
    )
    return rows.select(F.inline(F.array(row)))


class _Raking:
    """Iterative proportional fitting over a materialized table of `cell` and `tokens`."""

    def __init__(self, cells_df: DataFrame, margins: Sequence[Margin]):
        self._cells, self._margins = cells_df, margins
        self._is_small = cells_df.count() <= SINGLE_TASK_CELLS

    def fit(self, fraction: float, tolerance: float, max_sweeps: int) -> DataFrame:
        """Return the target `shares` and fitted sampling `probability` for each `cell`."""
        probability = F.least("rate", F.lit(1.0))
        df = materialize(
            self._with_targets(fraction).withColumn("rate", F.lit(float(fraction)))
        )
        sweeps_per_batch = _SWEEPS_PER_TASK if self._is_small else 1
        for _ in range(0, max_sweeps, sweeps_per_batch):
            for _ in range(sweeps_per_batch):
                df = self._sweep(df.withColumn("earlier", probability), probability)
            df = materialize(df)
            if df.filter(F.abs(probability - F.col("earlier")) > tolerance).isEmpty():
                break
        return df.select("cell", "shares", probability.alias("probability"))

    def _sweep(self, df: DataFrame, probability: Column) -> DataFrame:
        for margin_index in range(len(self._margins)):
            df = self._with_total(
                df, margin_index, F.col("tokens") * probability, "reached"
            )
            target = F.col("budget") * F.col("shares")[margin_index]
            factor = F.coalesce(F.try_divide(target, "reached"), F.lit(1.0))
            df = df.withColumn(
                "rate", F.least(F.col("rate") * factor, F.lit(_MAX_RATE))
            )
            df = df.drop("reached")
        return df

    def _with_targets(self, fraction: float) -> DataFrame:
        """Add the total token `budget` and the target `shares` for each cell's margin values."""
        df, weights, sum_exprs = self._cells, [], []
        for margin_index, margin in enumerate(self._margins):
            df = self._with_total(
                df, margin_index, F.col("tokens"), f"available_{margin_index}"
            )
            available_tokens = F.col(f"available_{margin_index}")
            weights.append(margin.weight(F.col("cell")[margin_index], available_tokens))
            sum_exprs.append(F.sum(weights[-1] * F.col("tokens") / available_tokens))
        total_tokens, *weight_sums = df.agg(F.sum("tokens"), *sum_exprs).first()
        shares = [
            weight / (total or 1)
            for weight, total in zip(weights, weight_sums, strict=True)
        ]
        budget = F.lit(fraction * (total_tokens or 0.0)).alias("budget")
        return df.select("cell", "tokens", F.array(*shares).alias("shares"), budget)

    def _with_total(
        self, df: DataFrame, margin_index: int, amount: Column, name: str
    ) -> DataFrame:
        """Add column `name` with the sum of `amount` over all cells that share a margin value."""
        # Use a single-element array to make the join key null-safe.
        key = F.slice("cell", margin_index + 1, 1)
        if self._is_small:
            return df.coalesce(1).withColumn(
                name, F.sum(amount).over(Window.partitionBy(key))
            )
        df = df.withColumn("value", key)
        totals_df = df.groupBy("value").agg(F.sum(amount).alias(name))
        return Lookup(totals_df, ["value"]).join(df).drop("value")


def _column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
