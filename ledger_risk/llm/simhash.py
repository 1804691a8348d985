"""SimHash fingerprints and the search for close ones, in SQL expressions only.

Fingerprints follow Charikar (2002), and the search follows Manku, Jain and Das Sarma (2007).
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    forall,
    get,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    struct,
    xxhash64,
    zeroifnull,
)

from ledger_risk.operators.grouped import unique_column_name, with_group_aggregates
from ledger_risk.operators.lookup import lookup_join
from ledger_risk.sources.scratch import Workspace

FINGERPRINT_BITS = 64

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A bucket of a table is compared in pieces of about this many fingerprints.
_CHUNK_SIZE = 256


def _simhash_aggregate(term: str, weight: str) -> Column:
    """The aggregate that sets each bit which more than half the weight of the term hashes has.

    One sum counts for two bits, in its two halves.
    """
    half = FINGERPRINT_BITS // 2
    sums = [
        f"sum(({term} >> {bit} & {2**half + 1}) * {weight})"
        for bit in reversed(range(half))
    ]
    in_favour = [
        f"{each} >> {shift} & {2**half - 1}" for shift in (half, 0) for each in sums
    ]
    bits = (f"if(2 * ({votes}) > sum({weight}), '1', '0')" for votes in in_favour)
    return expr(f"bigint(conv(concat({', '.join(bits)}), 2, -10))")


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The `keys` of each document with its 64-bit `fingerprint`.

    Terms are pairs of adjacent lower-case words: single words would give all long texts of a
    language the same fingerprint. At each occurrence, a term's hash votes for its set bits and
    against the others, with a weight that favours long and hence rare words. A bit is set if its
    votes add up to more than 0.

    Texts of any length are read whole, and one that is null or has no words gets 0. Rows with
    equal keys and text give one row, null keys included. Other columns are ignored, and an empty
    table gives an empty result.
    """
    names = ("_version", "_words", "_place", "_word", "_next", "_term", "_weight")
    version, words, place, word, following, term, weight = (
        unique_column_name(docs, n) for n in names
    )
    text = col("text").cast("string")
    split = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
    length = zeroifnull(F.length(word)) + zeroifnull(F.length(following))
    terms = (
        docs.select(*keys, xxhash64(text).alias(version), split.alias(words))
        .select("*", posexplode_outer(words).alias(place, word))
        .withColumn(following, get(words, col(place) + 1))
        .withColumns({term: xxhash64(word, following), weight: length})
    )
    counted = terms.groupBy(*keys, version).agg(
        _simhash_aggregate(term, weight).alias("fingerprint")
    )
    return counted.drop(version)


def hamming_distance(one: Column, other: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return bit_count(one.bitwiseXOR(other))


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of equal bits: 1 for equal texts, and about a half for unrelated ones."""
    return 1 - hamming_distance(one, other) / FINGERPRINT_BITS


def build_table_masks(radius: int, key_blocks: int) -> list[int]:
    """For each table, the bits that its permutation puts first, as a signed mask.

    The bits form `radius + key_blocks` blocks, and each choice of `key_blocks` leads one table.
    At most `radius` blocks of a close pair differ, so it agrees on the key of some table.
    """
    count = radius + key_blocks
    if radius < 0 or key_blocks < 1 or count > FINGERPRINT_BITS:
        raise ValueError(
            f"the radius and at least one key block must fit in {FINGERPRINT_BITS} bits"
        )
    edges = [FINGERPRINT_BITS * block // count for block in range(count + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(edges)]
    return [
        (sum(chosen) + 2**63) % 2**64 - 2**63
        for chosen in combinations(blocks, key_blocks)
    ]


def _group_by_fingerprint(prints: DataFrame) -> DataFrame:
    """Each distinct `fingerprint`, with the number of its `copies` and their `first_id`."""
    totals = F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    return prints.filter("fingerprint IS NOT NULL").groupBy("fingerprint").agg(*totals)


def _find_neighbors(
    classes: DataFrame, radius: int, key_blocks: int, workspace: Workspace
) -> DataFrame:
    """Rows of a class as `own` and some others as `near`; together they hold each pair twice."""
    masks = array(
        *(lit(mask).cast("long") for mask in build_table_masks(radius, key_blocks))
    )
    tables = classes.select(
        struct("*").alias("own"), posexplode(masks).alias("table", "mask")
    )
    entries = tables.selectExpr("own", "table", "own.fingerprint & mask AS prefix")
    sized = with_group_aggregates(
        entries, ["table", "prefix"], size=F.count("*")
    ).filter("size > 1")
    crowded = workspace.store(
        sized.withColumn("pieces", ceil(col("size") / _CHUNK_SIZE))
    )
    piece = expr("pmod(xxhash64(own.fingerprint), pieces) AS piece")
    pieces = crowded.groupBy("table", "prefix", piece).agg(
        collect_list("own").alias("others")
    )
    probes = crowded.withColumn("piece", explode(expr("sequence(0, pieces - 1)")))

    def is_found_here(other: Column) -> Column:
        difference = col("own.fingerprint").bitwiseXOR(other["fingerprint"])
        earlier = F.slice(masks, 1, col("table"))
        is_first = forall(earlier, lambda mask: difference.bitwiseAND(mask) != 0)
        return bit_count(difference).between(1, radius) & is_first

    met = probes.join(pieces, ["table", "prefix", "piece"])
    return met.select("own", F.filter("others", is_found_here).alias("near"))


def find_near_pairs(
    prints: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """All pairs of different fingerprints that are at most `radius` bits apart, each once.

    Documents with one fingerprint form a class, which their least id stands for; `prints` itself
    is the membership. Null fingerprints have no pairs. More `key_blocks` mean more tables with
    smaller buckets: 3 gives keys of about 32 bits, which suits a few billion documents.

    Returns:
        `doc_id`, `fingerprint`, `other_id`, `other_fingerprint` and their `distance`.
    """
    with Workspace(prints.sparkSession) as workspace:
        found = _find_neighbors(
            workspace.store(_group_by_fingerprint(prints)),
            radius,
            key_blocks,
            workspace,
        )
        later = "explode(filter(near, other -> other.fingerprint > own.fingerprint)) AS other"
        pairs = found.selectExpr("own", later).selectExpr(
            "own.first_id AS doc_id",
            "own.fingerprint",
            "other.first_id AS other_id",
            "other.fingerprint AS other_fingerprint",
            "bit_count(own.fingerprint ^ other.fingerprint) AS distance",
        )
        return workspace.keep(pairs)


def with_near_counts(
    prints: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Sum up the `near_pairs` of stored `prints` for each row, without listing them.

    Returns:
        The rows with `n_near`, the number of other rows within `radius`, copies included, and
        `first_near_id`, the least id among these and the row itself. Both are null for a null
        fingerprint.
    """
    with Workspace(prints.sparkSession) as workspace:
        classes = workspace.store(_group_by_fingerprint(prints))
        around = _find_neighbors(classes, radius, key_blocks, workspace).selectExpr(
            "own.fingerprint",
            "aggregate(near.copies, 0L, (total, copies) -> total + copies) AS copies",
            "array_min(near.first_id) AS first_id",
        )
        totals = (F.sum("copies") - 1).alias("n_near"), F.min("first_id").alias(
            "first_near_id"
        )
        counts = workspace.keep(
            classes.unionByName(around).groupBy("fingerprint").agg(*totals)
        )
    return lookup_join(
        prints.drop("n_near", "first_near_id"), counts, ["fingerprint"], "left"
    )
