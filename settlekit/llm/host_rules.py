"""Quality rules that judge whole hosts by how often their documents fail.

A host with three documents says little, so each failure rate is shrunk towards a beta prior that
is estimated from all hosts. Only built-in expressions are used, and texts are never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from settlekit.llm.expressions import WORD_PATTERN, let, split_words
from settlekit.operators.skew import lookup
from settlekit.storage.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
LOW_32_MASK = (1 << 32) - 1

# The prior counts as at least and at most this many documents.
PRIOR_WEIGHT_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """A document that is too short or too repetitive is dropped, whatever its host.

    Those failures and the ones on symbols, lines and word length all count against the host.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5


def extract_host(url: Column) -> Column:
    """The lower-case host of a URL without a leading `www.` or `m.`; null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def _filter_duplicate_key_items(items: Column, key) -> Column:
    """Those items whose key occurs more than once, given that items sort by their key."""

    def repeated(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return key(item).isin(
                key(get(ordered, place - 1)), key(get(ordered, place + 1))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(items), repeated)


def _repeated_word_count(words: Column, width: int) -> Column:
    """How many words lie in a window that occurs twice or more.

    Sorting numbers that hold a hash and a position finds the few candidates cheaply. Only those
    are then spelled out and compared, so the count is exact.
    """

    def window(start: Column) -> list[Column]:
        return [
            get(words, start + offset if offset else start) for offset in range(width)
        ]

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(LOW_32_MASK).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        reach = transform(
            starts, lambda at, n: least(get(starts, n + 1) - at, lit(width))
        )
        return aggregate(reach, lit(0), lambda total, more: total + more)

    starts = sequence(lit(0), F.size(words) - width)
    numbers = transform(
        starts, lambda start: shiftleft(xxhash64(*window(start)), 32) + start
    )
    candidates = _filter_duplicate_key_items(
        numbers, lambda number: shiftright(number, 32)
    )
    repeats = _filter_duplicate_key_items(
        transform(candidates, spelled), lambda item: item["words"]
    )
    return when(
        F.size(words) > width, let(sort_array(repeats["start"]), covered)
    ).otherwise(0)


def _compute_quality_signals(text: Column, rules: QualityRules) -> Column:
    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _repeated_word_count(words, rules.repeat_window),
            "n_lines": F.size(lines),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(worded_lines, lambda lines: measure(words, lines)),
    )


def evaluate_documents(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Each document's signals, with `base_failed` and, for all rules together, `rule_failed`."""
    signals = _compute_quality_signals(coalesce("text", lit("")), rules)
    words = col("n_words")
    shortest, longest = rules.mean_word_length
    base_failed = (words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * words
    )
    rule_failed = (
        base_failed
        | (col("n_symbols") > rules.max_symbols_per_word * words)
        | (col("n_dup_lines") > rules.max_duplicate_line_share * col("n_lines"))
        | ~col("word_chars").between(shortest * words, longest * words)
    )
    measured = documents.select("doc_id", host.alias("host"), inline(array(signals)))
    return measured.withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and the weight of a beta prior, from each host's `documents` and `failures`.

    This is the method of moments for the beta-binomial: whatever spread between hosts chance
    does not explain is taken as the spread of their true rates.
    """
    size = col("documents").cast("double")
    failures = col("failures").cast("double")
    count, total, failed, size_squares, rate_squares = hosts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size**2),
        F.sum(failures**2 / size),
    ).first()
    lightest, heaviest = PRIOR_WEIGHT_RANGE
    if not count:
        return 0.0, heaviest
    mean = failed / total
    variance = mean * (1 - mean)
    unexplained = rate_squares - total * mean**2 - variance * (count - 1)
    possible = variance * (total - size_squares / total - (count - 1))
    if min(unexplained, possible) <= 0:
        return mean, heaviest
    return mean, min(max(possible / unexplained - 1, lightest), heaviest)


def evaluate_hosts(
    judged: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per host of some judged documents: its shrunk `host_failure_rate`, and `host_passed`."""
    hosts = materialize(
        judged.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), count_if("rule_failed").alias("failures"))
    )
    mean, weight = fit_beta_prior(hosts)
    rate = (col("failures") + mean * weight) / (col("documents") + weight)
    passed = rate <= rules.max_host_failure_rate
    return hosts.select(
        "host", rate.alias("host_failure_rate"), passed.alias("host_passed")
    )


def apply_host_rules(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per input row: its signals, its host's verdict, and whether it is `kept`.

    A document is kept if it passes the base rules and its host passes. One without a host is
    judged by the base rules alone. A null or empty text has no words and fails; a long one is
    measured whole. Repeated rows and null ids count like any other, a rate exactly at the limit
    passes, other columns are ignored, and no rows give no rows.
    """
    judged = materialize(evaluate_documents(documents, host, rules))
    kept = ~col("base_failed") & coalesce("host_passed", lit(True))
    return lookup(judged, evaluate_hosts(judged, rules), "host").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            kept.alias("kept"),
            "rule_failed",
            "host",
            "host_failure_rate",
        ),
    )
