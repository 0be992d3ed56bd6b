"""Learned decision lists over text statistics.

Sequential covering turns labelled documents into an ordered list of rules, each a
conjunction of thresholds on readable statistics: a rule is grown on two thirds of
the labelled rows, pruned on the rest, kept if it is precise there, and the rows it
covers are set aside before the next one is grown.  The list becomes one Spark
conditional expression, so applying it to a corpus needs no model file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.byte_hashes import WordArrays, joined_hashes, mixed, text_groups
from panelforge.llm.storage import read_table, stored

#: Labelled documents that rules are learned from, at most.
LABEL_SAMPLE = 20_000
#: Share of bad documents among those that a rule or a flagged word must reach.
PRECISION = 0.9

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits",
          "n_marks", "n_distinct_words", "n_flagged_words")
#: ASCII letters in lower case, other ASCII characters than letters and digits as spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: What rules may test, as SQL over the counts.
FEATURES = {
    "words": "double(n_words)",
    "chars_per_word": "try_divide(word_chars, n_words)",
    "symbols_per_char": "try_divide(n_symbols, word_chars)",
    "repeated_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "words_per_line": "try_divide(n_words, n_lines)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "digit_share": "try_divide(n_digits, word_chars)",
    "marks_per_word": "try_divide(n_marks, n_words)",
    "distinct_word_share": "try_divide(n_distinct_words, n_words)",
    "flagged_words": "double(n_flagged_words)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: pd.DataFrame) -> np.ndarray:
        v = values[self.feature].to_numpy()
        return v > self.threshold if self.above else v <= self.threshold

    def column(self) -> Column:
        v = F.coalesce(F.expr(FEATURES[self.feature]), F.lit(0.0))
        return v > self.threshold if self.above else v <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def word_hash(word: str) -> int:
    return int(WordArrays([word.encode()]).hashes[0])


def group_statistics(texts: list[bytes], flagged: np.ndarray) -> np.ndarray:
    """The ``COUNTS`` of each text, one row per text."""
    words = WordArrays(texts)
    n, sizes = len(texts), np.diff(words.first)
    owner = np.repeat(np.arange(n), sizes)
    per_text = lambda where: np.bincount(where, minlength=n)

    salted = mixed(words.hashes + mixed(owner.astype(np.uint64) + np.uint64(1)))
    distinct = np.unique(salted, return_index=True)[1]
    covered = np.zeros(len(owner), bool)
    windows = joined_hashes(salted, 3)
    if len(windows):
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = np.flatnonzero((times[which] > 1) & (owner[:-2] == owner[2:]))
        for k in range(3):
            covered[again + k] = True

    data = np.frombuffer(b" ".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, n)

    def bytes_in(wanted: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(wanted[data])])
        starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
        return sums[starts + lengths] - sums[starts]

    code = np.arange(256)
    letter = lambda test: np.array([c < 128 and test(chr(c)) for c in code])
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    plain = WordArrays([text.translate(PLAIN) for text in texts])
    hits = np.isin(plain.hashes, flagged)
    return np.column_stack([
        sizes,
        bytes_in((code & 0xC0 != 0x80) & ~np.isin(code, [32, 9, 10, 11, 12, 13])),
        bytes_in(np.isin(code, list(SYMBOLS))),
        [len(x) - len(set(x)) for x in lines],
        per_text(owner[covered]),
        [len(x) for x in lines],
        bytes_in(letter(str.isupper)),
        bytes_in(letter(str.isdigit)),
        bytes_in(letter(lambda c: c.isprintable() and not c.isalnum() and c != " ")),
        per_text(owner[distinct]),
        per_text(np.repeat(np.arange(n), np.diff(plain.first))[hits]),
    ])


def with_statistics(docs: DataFrame, flagged_words: list[str] = (), text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``statistics`` of the ``COUNTS`` of each text (null: none)."""
    flagged = np.array([word_hash(w) for w in flagged_words], np.uint64)

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [group_statistics(group, flagged) for _, group in text_groups(batch.tolist())]
            yield pd.DataFrame(np.concatenate(parts) if parts else np.empty((0, len(COUNTS)), np.int64), columns=list(COUNTS))

    return docs.withColumn("statistics", counted(F.col(text).cast("binary")))


def flagged_vocabulary(labelled: DataFrame, bad: str = "toxic") -> list[str]:
    """Words that mark bad documents in ``labelled(text, <bad>)``: found in at least
    five of them and 0.4 % of all, and hardly in others."""
    total = labelled.count()
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")
    shares = labelled.select(F.col(bad).alias("bad"), words).filter("word <> ''").groupBy("word").agg(
        F.count("*").alias("n"), F.avg("bad").alias("share"))
    chosen = shares.filter((F.col("n") >= max(5, total // 250)) & (F.col("share") >= PRECISION))
    return sorted(r.word for r in chosen.orderBy(F.desc("n"), "word").limit(200).collect())


def grow(values: pd.DataFrame, bad: np.ndarray, steps: dict[str, np.ndarray]) -> Rule:
    """Add the threshold with the highest information gain until only bad rows are left."""
    rule, rows = [], np.ones(len(bad), bool)
    while (~bad[rows]).any():
        p, n = bad[rows].sum(), (~bad[rows]).sum()
        before, best = np.log2(p / (p + n)) if p else 0, (1e-9, None)
        for feature, cuts in steps.items():
            v = values[feature].to_numpy()[rows]
            at = np.searchsorted(cuts, v, "left")
            below = [np.cumsum(np.bincount(at[b], minlength=len(cuts) + 1))[:-1] for b in (bad[rows], ~bad[rows])]
            for above in (False, True):
                pos, neg = (p - below[0], n - below[1]) if above else below
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(pos > 0, pos * (np.log2(pos / (pos + neg)) - before), 0)
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = gain[k], Condition(feature, above, float(cuts[k]))
        if best[1] is None:
            break
        rule.append(best[1])
        rows &= best[1].holds(values)
    return tuple(rule)


def covers(rule: Rule, values: pd.DataFrame) -> np.ndarray:
    rows = np.ones(len(values), bool)
    for condition in rule:
        rows &= condition.holds(values)
    return rows


def prune(rule: Rule, values: pd.DataFrame, bad: np.ndarray) -> tuple[Rule, float, int]:
    """The beginning of the rule that is best on held-back rows, its precision there
    (one bad and one good row added) and the bad rows it finds."""
    best = ((), -1.0, 0)
    worth = -2.0
    for size in range(1, len(rule) + 1):
        rows = covers(rule[:size], values)
        p, n = int(bad[rows].sum()), int((~bad[rows]).sum())
        if p + n and (p - n) / (p + n + 2) > worth:
            worth, best = (p - n) / (p + n + 2), (rule[:size], (p + 1) / (p + n + 2), p)
    return best


def learn_rules(values: pd.DataFrame, bad: np.ndarray, precision: float = PRECISION) -> list[Rule]:
    """Ordered rules that reject bad rows.  Every third row is held back for pruning;
    learning ends when the next rule would not be precise enough there."""
    held = np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []
    steps = {f: np.unique(np.quantile(values[f], np.linspace(0, 1, 129))) for f in values.columns} if len(bad) else {}
    left = np.ones(len(bad), bool)
    while bad[left & ~held].any():
        rule = grow(values[left & ~held], bad[left & ~held], steps)
        rule, share, found = prune(rule, values[left & held], bad[left & held])
        if not rule or share < precision or not found:
            break
        rules.append(rule)
        left &= ~covers(rule, values)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a row with the ``COUNTS`` columns, else null."""
    number = F.lit(None).cast("int")
    for k in reversed(range(len(rules))):
        every = F.lit(True)
        for condition in rules[k]:
            every = every & condition.column()
        number = F.when(every, k + 1).otherwise(number)
    return number


def fit(docs: DataFrame, labels: DataFrame) -> tuple[list[Rule], list[str]]:
    """Rules and flagged words from ``labels(doc_id, quality, toxic)`` of ``docs``.

    A document is bad if its quality is 0 or it is toxic; of several labels for it the
    worst count.  Rows without a label,
    and labels without a document, are left out; without labels there are no rules
    and everything is kept."""
    marked = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABEL_SAMPLE).select(
        "doc_id", F.coalesce("toxic", F.lit(0)).alias("toxic"), ((F.col("quality") == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("bad"))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id"), "labelled")
    flagged = flagged_vocabulary(sample)
    known = with_statistics(sample, flagged).select("doc_id", "bad", "statistics.*")
    known = known.select("doc_id", "bad", *(F.coalesce(F.expr(v), F.lit(0.0)).alias(k) for k, v in FEATURES.items())).toPandas()
    known = known.sort_values(["doc_id", "words"]).reset_index(drop=True)
    return learn_rules(known[list(FEATURES)], known["bad"].to_numpy(bool)), flagged


def _judged(docs: DataFrame, rules: list[Rule], flagged: list[str]) -> DataFrame:
    """``(row, statistics, rule)``: the columns of ``docs`` are kept apart in ``row``."""
    rows = with_statistics(docs.select(F.struct(*docs.columns).alias("row")), flagged, "row.text")
    return rows.select("row", "statistics", "statistics.*").select("row", "statistics", verdict(rules).alias("rule"))


def rejected_by(docs: DataFrame, rules: list[Rule], flagged: list[str]) -> DataFrame:
    """``docs`` with ``statistics`` and ``rule``, the number of the rule that rejects
    the document (null: kept).  They replace columns of these names."""
    own = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("statistics", "rule")]
    return _judged(docs, rules, flagged).select(*own, "statistics", "rule")


def accepted(docs: DataFrame, rules: list[Rule], flagged: list[str]) -> DataFrame:
    """The rows of ``docs``, whatever their columns, that no rule rejects."""
    return _judged(docs, rules, flagged).filter("rule is null").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, the basic length and repetition rule, and
    whether the learned rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules, flagged = fit(docs, read_table(spark, data_dir, "labels"))
    found = rejected_by(docs, rules, flagged).select("doc_id", "statistics.*", "rule")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule", "n_flagged_words")
