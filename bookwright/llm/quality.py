"""Document quality filtering with a rule cascade that short-circuits on the first failure.

Rule order affects the cost, but not whether a document passes. Each rule is profiled on a sample,
and the rules that reject the most documents per second run first.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from bookwright.llm.text import limit_arrow_batch_size, text_or_empty

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3
_LETTERED_WORD = re.compile(r"[^\W\d_][^\x20\x09-\x0D]*")


class TextMetrics:
    """Quality metrics for one UTF-8 text, computed lazily and cached."""

    def __init__(self, data: bytes):
        self.data = data
        self.words = data.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in all words."""
        return len(b"".join(self.words).decode(errors="replace"))

    @cached_property
    def n_symbols(self) -> int:
        """Number of symbol characters typical of markup and tables."""
        return len(self.data) - len(self.data.translate(None, _SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines of the text."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of duplicate lines, excluding first occurrences."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        """Total bytes in duplicate lines, excluding first occurrences."""
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a word trigram that occurs more than once."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(_WINDOW_WORDS))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
        return int(
            np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS, np.int8)))
        )

    @cached_property
    def n_shouted_words(self) -> int:
        """Number of all-caps words (at least one A-Z and no a-z)."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_lettered_words(self) -> int:
        """Number of words containing a letter in any script."""
        return len(_LETTERED_WORD.findall(self.data.decode(errors="replace")))


class Rule(NamedTuple):
    """A named quality rule whose ``rejects`` predicate is true for texts that fail it."""

    name: str
    rejects: Callable[[TextMetrics], bool]


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and mean seconds per document, measured on a sample."""

    rule: Rule
    selectivity: float
    seconds: float


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

RULES = (
    Rule("too_short", lambda text: text.n_words < MIN_WORDS),
    Rule(
        "repetitive",
        lambda text: 100 * text.n_repeat_words > MAX_REPEAT_PERCENT * text.n_words,
    ),
    Rule(
        "odd_word_length",
        lambda text: not 2 <= text.word_chars / max(text.n_words, 1) <= 12,
    ),
    Rule("symbols", lambda text: text.n_symbols > 0.1 * text.n_words),
    Rule("repeated_lines", lambda text: text.dup_line_bytes > 0.3 * len(text.data)),
    Rule("shouting", lambda text: text.n_shouted_words > 0.5 * text.n_words),
    Rule("few_letters", lambda text: text.n_lettered_words < 0.7 * text.n_words),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_size: int = 2000,
    seed: int = 0,
) -> list[RuleEstimate]:
    """Profile ``rules`` and return their estimates in descending order of rejections per second.

    Every rule runs on the executors against a random sample of about ``sample_size`` documents.
    Input order is preserved for ties, and for all rules if the sample is empty.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for index, rule in enumerate(rules):
                rejected, elapsed_ns = 0, 0
                for text in map(TextMetrics, texts):
                    start_ns = time.thread_time_ns()
                    rejected += bool(rule.rejects(text))
                    elapsed_ns += time.thread_time_ns() - start_ns
                rule_stats = [[index], [len(texts)], [rejected], [elapsed_ns]]
                yield pa.record_batch(
                    rule_stats, ["number", "tried", "rejected", "nanoseconds"]
                )

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = docs.select(text_or_empty().cast("binary").alias("text")).sample(
        fraction, seed
    )
    stats = sample.mapInArrow(
        profile, "number long, tried long, rejected long, nanoseconds long"
    )
    totals = stats.groupBy("number").sum("tried", "rejected", "nanoseconds").collect()

    estimates = [RuleEstimate(rule, 0.0, 0.0) for rule in rules]
    for index, n_docs, rejected, elapsed_ns in totals:
        estimates[index] = RuleEstimate(
            rules[index], rejected / n_docs, elapsed_ns / n_docs / 1e9
        )
    return sorted(estimates, key=lambda est: -est.selectivity / max(est.seconds, 1e-9))


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], measures: Sequence[str] = ()
) -> DataFrame:
    """Apply ``rules`` in order to each full text, adding ``kept`` and ``failed_rule`` columns.

    ``failed_rule`` is the first rule to reject the text; later rules are skipped. ``measures``
    names integer :class:`TextMetrics` attributes to add as columns. These are computed for every
    row, so they do not benefit from short-circuiting.

    Null text is treated as an empty string with no words. Rows are evaluated independently,
    including duplicates. Empty input produces empty output, and the new columns overwrite existing
    columns of the same name.
    """
    limit_arrow_batch_size(docs.sparkSession)
    result_type = pa.struct(
        dict.fromkeys(measures, pa.int64()) | {"failed_rule": pa.string()}
    )

    def evaluate(text: TextMetrics) -> tuple:
        failed_rule = next((rule.name for rule in rules if rule.rejects(text)), None)
        return *(getattr(text, measure) for measure in measures), failed_rule

    @arrow_udf(from_arrow_type(result_type))
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate(TextMetrics(text.as_py())) for text in texts], result_type
        )

    result = evaluate_batch(text_or_empty().cast("binary"))
    columns = {name: result[name] for name in result_type.names}
    return docs.withColumns(columns | {"kept": result["failed_rule"].isNull()})


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Run :func:`apply_cascade` on ``docs`` with the rule order chosen by :func:`plan_cascade`.

    ``kept`` is deterministic. ``failed_rule`` can vary between runs if a text fails several rules.
    """
    ordered_rules = [
        estimate.rule for estimate in plan_cascade(docs, rules, sample_size)
    ]
    return apply_cascade(docs, ordered_rules, measures)
