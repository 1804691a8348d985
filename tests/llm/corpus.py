"""Corpus builders and brute-force reference implementations. All test texts are synthetic."""

import random
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_identity",
        "_kept",
        "_lines",
        "_place",
        "_findings",
        "_prediction",
        "_part",
        "_before",
    ),
    *(
        "_rank",
        "_run",
        "_words",
        "_term",
        "_version",
        "item",
        "key",
        "label",
        "others",
        "a.b",
    ),
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`, adding each of `CONFLICTING_COLUMN_NAMES` set to 'extra'."""
    return make_df(spark, rows, schema).withColumns(
        {n: lit("extra") for n in CONFLICTING_COLUMN_NAMES}
    )


def preserves_extra_columns(df: DataFrame) -> bool:
    """Return whether the extra columns added by `make_documents_df` are unchanged."""
    table = df.toArrow()
    return all(
        set(table[name].to_pylist()) <= {"extra"} for name in CONFLICTING_COLUMN_NAMES
    )


def random_words(
    seed: object, count: int, alphabet: str = ascii_lowercase
) -> list[str]:
    """Generate `count` random words of three to eight letters."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(seed: object, count: int, *alphabet: str) -> str:
    """Generate a line of `count` space-separated random words."""
    return " ".join(random_words(seed, count, *alphabet))


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in the text."""
    words = text.split(" ")
    positions = random.Random(str(seed)).sample(range(len(words)), num_replacements)
    for position, word in zip(
        positions, random_words(("edit", seed), num_replacements)
    ):
        words[position] = word
    return " ".join(words)


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def jaccard_components(sets: Mapping[object, set], min_similarity: str) -> dict:
    """Run `connected_components` on all pairs of non-empty sets that meet the Jaccard threshold."""
    threshold = Fraction(min_similarity)
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(sets.items(), 2)
        if not left.isdisjoint(right)
        and len(left & right) >= threshold * len(left | right)
    ]
    return connected_components(sets, edges)
