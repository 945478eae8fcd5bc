"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from settlekit.operators.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """
    bucket component_id count document domain end epoch host identity ids key kept label length
    n_pseudonyms n_tokens n_words node offset path piece quality root score shard size start tokens
""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, length: int) -> str:
    """Generate text with a long-tailed word frequency distribution and varying line lengths."""
    syllables = "ka lo mi ne ru sé ta vo zu ße dri pan The of".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 3, 4))))
        for _ in range(length)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [".\n", ", "]) for word in random_words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = words(text)
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(prose(rng, rng.randint(0, 1)))
    return " ".join(tokens)


def edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "  two \n words  ",
        "wide space   and more 　 x\x1cy \x85z",
        "İstanbul ΟΔΟΣ é ́ 日本語 😀😀 it's  'll \x00 nul",
        "a\n\n\nb \n c\r\nd\t\te   f <|endoftext|> g<|endoftext|>",
        "x" * 5_000,
        "echo " * 300,
        prose(rng, 30_000),
    ]


def edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a duplicate row, an id with two texts, and rows with null ids."""
    rng = random.Random(2)
    duplicate_row = (-5, prose(rng, 60))
    return [
        *enumerate(edge_case_texts(), first_id),
        duplicate_row,
        duplicate_row,
        (-7, prose(rng, 50)),
        (-7, prose(rng, 70)),
        (None, prose(rng, 40)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (id, text) rows, optionally with language and source."""
    padded_rows = [
        (*row, None, None)[:4] + (len(row[1]) if row[1] else None,) for row in rows
    ]
    return create_small_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in (*CLASHING_NAMES, "dotted.name") if name not in rows.columns
    ]
    return rows.withColumns({name: lit("extra") for name in extra_columns})


def to_sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def junk(rng: random.Random, length: int) -> str:
    """Generate low-quality text by applying one randomly chosen corruption to prose."""
    tokens = words(prose(rng, length))
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            f"{tokens[0]} " * length,
            " ".join(tokens[:4]),
        ]
    )
